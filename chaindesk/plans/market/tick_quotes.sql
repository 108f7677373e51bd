-- One quote per contract and tick: the one loaded last.
-- uses: complete_quotes
SELECT *, created_at AS tick_at
FROM complete_quotes
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY underlying, expiry, strike, side, created_at)
