-- The quotes of all landed fetches.
-- uses: landed_snapshots AS chain_snapshots, ingest_chain_quotes
SELECT * RENAME (snapshot_id AS fetch_id) FROM ingest_chain_quotes
