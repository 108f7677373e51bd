-- The survivor of each group of copies.
-- uses: complete_quotes
SELECT max(quote_id) AS quote_id, underlying, expiry, strike, side, created_at,
       last(q.last_price ORDER BY q.quote_id) AS last_price, count(*) AS copies,
       count(DISTINCT (q.last_price, oi, volume, iv)) > 1 AS conflicting
FROM complete_quotes q
GROUP BY underlying, expiry, strike, side, created_at
