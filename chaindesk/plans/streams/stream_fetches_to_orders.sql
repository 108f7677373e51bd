-- The decision after every landed fetch, on the signals stored once its delivery has been processed.
-- uses: delivered_snapshots, polls_per_delivery AS order_polls, signals_per_delivery AS stored_signals
-- uses: instruments_per_delivery AS instruments, order_decisions
SELECT poll_id AS fetch_id, decision, snapshot_id AS signal_fetch_id, strike, side, security_id, quantity,
       target_price, stop_price
FROM order_decisions LEFT JOIN stored_signals USING (signal_id)
