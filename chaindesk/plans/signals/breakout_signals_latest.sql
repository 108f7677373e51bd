-- The unsignalled breakout candidates of the newest tick.
-- uses: breakout_candidates, newest_ticks
SELECT * EXCLUDE (tick_at)
FROM breakout_candidates
SEMI JOIN newest_ticks USING (underlying, expiry, tick_at)
ANTI JOIN stored_signals USING (quote_id)
