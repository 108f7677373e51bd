-- The landed snapshots, each with the delivery that brings it when the range of fetch ids is cut into thirds.
-- uses: landed_snapshots
SELECT s.*, (snapshot_id >= low + span // 3)::INT + (snapshot_id >= low + 2 * span // 3)::INT AS delivery
FROM landed_snapshots s, (SELECT min(fetch_id) AS low, max(fetch_id) - min(fetch_id) + 1 AS span FROM chain_fetches)
