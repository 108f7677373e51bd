-- The quotes on which either strategy fires, as signals.
-- uses: replay_momentum_signals, replay_breakout_signals
SELECT quote_id AS signal_id, underlying, expiry, strike, side, created_at, last_price,
       CASE WHEN b.emitted_at IS NULL THEN 'MOMENTUM_ONLY' WHEN m.emitted_at IS NULL THEN 'BREAKOUT_ONLY'
            ELSE 'BOTH' END AS source
FROM replay_momentum_signals m
FULL JOIN replay_breakout_signals b USING (quote_id, underlying, expiry, strike, side, created_at, last_price)
