-- Flattened quotes with an id that sorts by snapshot, position and side.
-- uses: ingest_chain_quotes
SELECT row_number() OVER (ORDER BY snapshot_id, strike_position, side) AS quote_id, * FROM ingest_chain_quotes
