-- Each breakout candidate at its first tick.
-- uses: breakout_candidates
SELECT * RENAME (tick_at AS emitted_at)
FROM breakout_candidates
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY tick_at) = 1
