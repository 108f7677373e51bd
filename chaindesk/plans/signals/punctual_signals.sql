-- The momentum signals as they were before the late quotes came.
-- uses: punctual_quotes AS option_quotes, replay_momentum_signals
SELECT * FROM replay_momentum_signals
