-- The complete quotes that no quote of their chain with a later time had overtaken.
-- uses: complete_quotes
SELECT * FROM complete_quotes
QUALIFY created_at = max(created_at) OVER (PARTITION BY underlying, expiry ORDER BY quote_id)
