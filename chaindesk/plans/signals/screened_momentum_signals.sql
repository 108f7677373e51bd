-- The momentum signals of the screened quotes.
-- uses: kept_quotes AS option_quotes, replay_momentum_signals
SELECT * FROM replay_momentum_signals
