-- The unsignalled momentum candidates of the newest tick that have no rival.
-- uses: momentum_candidates, newest_ticks
SELECT * EXCLUDE (tick_at, strength)
FROM momentum_candidates
SEMI JOIN newest_ticks USING (underlying, expiry, tick_at)
ANTI JOIN stored_signals USING (quote_id)
QUALIFY count(*) OVER (PARTITION BY underlying, expiry, strike, created_at) = 1
