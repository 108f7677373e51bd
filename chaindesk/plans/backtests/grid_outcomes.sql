-- What every signal makes under each pair of stop and target.
-- uses: testable_signals, forward_quotes
WITH grid AS (
    FROM unnest([1, 2, 5, 10]) stops(stop_points), unnest([2, 5, 10, 50, 100]) targets(target_points)
), exits AS (
    SELECT signal_id, stop_points, target_points, last_price - round(signal_price, 2) AS points
    FROM forward_quotes, grid
    WHERE points <= -stop_points OR points >= target_points
    QUALIFY row_number() OVER (PARTITION BY signal_id, stop_points, target_points ORDER BY created_at, quote_id) = 1
)
SELECT underlying, created_at::DATE AS trade_date, stop_points, target_points, points
FROM testable_signals CROSS JOIN grid LEFT JOIN exits USING (signal_id, stop_points, target_points)
