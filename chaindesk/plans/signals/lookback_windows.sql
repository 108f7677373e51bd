-- Every tick with all quotes of its chain from the ten minutes up to it. A contract's latest quote has recency 1.
-- uses: complete_quotes
SELECT t.tick_at, q.*,
       row_number() OVER (
           PARTITION BY q.underlying, q.expiry, q.strike, q.side, t.tick_at ORDER BY q.created_at DESC, q.quote_id DESC
       ) AS recency
FROM (SELECT DISTINCT underlying, expiry, created_at AS tick_at FROM complete_quotes) t
JOIN complete_quotes q
  ON q.underlying = t.underlying AND q.expiry = t.expiry
 AND q.created_at BETWEEN t.tick_at - INTERVAL 600 SECOND AND t.tick_at
