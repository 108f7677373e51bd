-- The admitted feed replies as raw snapshots.
-- uses: land_chain_fetches
SELECT fetch_id AS snapshot_id, account_id, f.underlying, expiry, fetched_at, payload
FROM chain_fetches f JOIN land_chain_fetches USING (fetch_id)
WHERE outcome = 'LANDED'
