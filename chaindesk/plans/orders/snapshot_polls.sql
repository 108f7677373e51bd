-- Every landed snapshot as a poll by its account.
SELECT snapshot_id AS poll_id, account_id, underlying, fetched_at AS polled_at FROM chain_snapshots
