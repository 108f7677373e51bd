-- Every landed snapshot as a poll that sees the signals of its own delivery.
SELECT snapshot_id AS poll_id, account_id, delivery || underlying AS underlying, fetched_at AS polled_at
FROM delivered_snapshots
