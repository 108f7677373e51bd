-- Each signal's first price in the minute after each horizon.
-- uses: testable_signals, forward_quotes
WITH horizons(horizon_seconds) AS (
    VALUES (60), (300), (900)
), marks AS (
    SELECT signal_id, horizon_seconds, quote_id AS mark_quote_id, (last_price - signal_price)::DECIMAL(19, 8) AS points,
           100 * points::DOUBLE / nullif(signal_price, 0) AS return_pct
    FROM forward_quotes, horizons
    WHERE last_price > 0 AND created_at BETWEEN signalled_at + to_seconds(horizon_seconds)
                                            AND signalled_at + to_seconds(horizon_seconds + 60)
    QUALIFY row_number() OVER (PARTITION BY signal_id, horizon_seconds ORDER BY created_at, quote_id) = 1
)
SELECT signal_id, horizon_seconds, mark_quote_id, points, return_pct
FROM testable_signals CROSS JOIN horizons LEFT JOIN marks USING (signal_id, horizon_seconds)
