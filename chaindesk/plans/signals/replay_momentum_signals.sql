-- Each momentum candidate at the first tick at which no rival blocks it.
-- uses: momentum_candidates
SELECT * EXCLUDE (tick_at, strength), tick_at AS emitted_at
FROM momentum_candidates c
WHERE NOT EXISTS (
    FROM momentum_candidates r
    WHERE r.underlying = c.underlying AND r.expiry = c.expiry AND r.strike = c.strike AND r.tick_at = c.tick_at
      AND r.created_at = c.created_at AND r.side != c.side
)
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY tick_at) = 1
