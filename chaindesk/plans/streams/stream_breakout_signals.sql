-- The stream ends with the same signals as the replay.
-- uses: replay_breakout_signals
SELECT * FROM replay_breakout_signals
