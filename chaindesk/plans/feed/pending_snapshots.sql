-- The snapshots that still wait to be processed.
SELECT * FROM chain_snapshots WHERE coalesce(is_processed, 0) = 0
