-- The momentum signals of flattened snapshots.
-- uses: numbered_legs AS option_quotes, replay_momentum_signals
SELECT q.snapshot_id, q.strike_position, s.quote_id AS signal_id, s.* EXCLUDE (quote_id)
FROM replay_momentum_signals s JOIN option_quotes q ON q.quote_id = s.quote_id
