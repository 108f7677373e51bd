-- The newest tick of each chain.
-- uses: complete_quotes
SELECT underlying, expiry, max(created_at) AS tick_at FROM complete_quotes GROUP BY ALL
