-- Every fault of every quote.
SELECT * FROM (
    SELECT quote_id, unnest([
        CASE WHEN underlying IS NULL OR expiry IS NULL OR strike IS NULL OR side IS NULL OR created_at IS NULL
               OR lower(side) NOT IN ('ce', 'pe') THEN 'INCOMPLETE' END,
        CASE WHEN last_price IS NULL OR last_price <= 0 THEN 'BAD_PRICE' END,
        CASE WHEN iv IS NULL OR iv <= 1 THEN 'BAD_IV' END,
        CASE WHEN oi IS NULL OR oi < 0 OR volume IS NULL OR volume < 0 THEN 'BAD_SIZE' END,
        CASE WHEN spot IS NULL OR spot <= 0 THEN 'BAD_SPOT' END,
        CASE WHEN top_bid_price > top_ask_price THEN 'CROSSED_BOOK' END,
        CASE WHEN created_at::DATE > expiry THEN 'EXPIRED' END,
        CASE WHEN isodow(created_at) > 5 OR created_at::TIME NOT BETWEEN TIME '09:15:00' AND TIME '15:30:00'
             THEN 'OFF_SESSION' END
    ]) AS fault
    FROM option_quotes
)
WHERE fault IS NOT NULL
