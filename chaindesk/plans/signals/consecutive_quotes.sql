-- Every quote at its own tick, beside its predecessor of the last ten minutes.
-- uses: complete_quotes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY underlying, expiry, strike, side ORDER BY created_at, quote_id) AS place
    FROM complete_quotes
)
SELECT q.created_at AS tick_at, q.* EXCLUDE (place), p.quote_id AS prev_quote_id, p.last_price AS prev_last_price,
       p.oi AS prev_oi, p.volume AS prev_volume, p.iv AS prev_iv
FROM numbered q
LEFT JOIN numbered p
  ON p.underlying = q.underlying AND p.expiry = q.expiry AND p.strike = q.strike AND p.side = q.side
 AND p.place = q.place - 1 AND p.created_at >= q.created_at - INTERVAL 600 SECOND
