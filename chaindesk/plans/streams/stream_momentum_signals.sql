-- The stream ends with the same signals as the replay.
-- uses: replay_momentum_signals
SELECT * FROM replay_momentum_signals
