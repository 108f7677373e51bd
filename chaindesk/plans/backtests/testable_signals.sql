-- The signals that name a contract, a time and a price.
SELECT * REPLACE (lower(side) AS side)
FROM stored_signals
WHERE underlying IS NOT NULL AND expiry IS NOT NULL AND strike IS NOT NULL AND created_at IS NOT NULL
  AND lower(side) IN ('ce', 'pe') AND last_price IS NOT NULL
