-- The quotes that name a contract and a time.
SELECT * REPLACE (lower(side) AS side)
FROM option_quotes
WHERE underlying IS NOT NULL AND expiry IS NOT NULL AND strike IS NOT NULL AND created_at IS NOT NULL
  AND lower(side) IN ('ce', 'pe')
