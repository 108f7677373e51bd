-- The momentum signals of the pending snapshots.
-- uses: pending_snapshots AS chain_snapshots, leg_signals
SELECT * EXCLUDE (signal_id) FROM leg_signals
