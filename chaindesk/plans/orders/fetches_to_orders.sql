-- The decision after every landed fetch, on the signals that the fetches themselves gave.
-- uses: landed_snapshots AS chain_snapshots, snapshot_polls AS order_polls, leg_signals AS stored_signals
-- uses: order_decisions
SELECT poll_id AS fetch_id, decision, snapshot_id AS signal_fetch_id, strike, side, security_id, quantity,
       target_price, stop_price
FROM order_decisions LEFT JOIN stored_signals USING (signal_id)
