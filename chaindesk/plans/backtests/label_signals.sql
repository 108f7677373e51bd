-- Every stored signal with its first quote five points or more from the entry.
-- uses: forward_quotes
WITH exits AS (
    SELECT *, last_price - round(signal_price, 2) AS points
    FROM forward_quotes
    WHERE abs(points) >= 5
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY created_at, quote_id) = 1
)
SELECT signal_id, round(s.last_price, 2)::DECIMAL(18, 2) AS entry,
       CASE WHEN points < 0 THEN 'STOPLOSS' WHEN points > 0 THEN 'TARGET' END AS result,
       e.quote_id AS exit_quote_id, e.created_at AS exit_at, e.last_price AS exit_price,
       points::DECIMAL(19, 8) AS points
FROM stored_signals s LEFT JOIN exits e USING (signal_id)
