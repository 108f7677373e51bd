-- The last two quotes of every contract.
-- uses: complete_quotes
SELECT underlying, expiry, strike, side, quote_id, created_at, last_price, oi, volume,
       lag(quote_id) OVER in_order AS prev_quote_id, lag(last_price) OVER in_order AS prev_last_price
FROM complete_quotes
WINDOW in_order AS (PARTITION BY underlying, expiry, strike, side ORDER BY created_at, quote_id)
QUALIFY lead(quote_id) OVER in_order IS NULL
