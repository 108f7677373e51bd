-- For each delivery, all snapshots that have arrived by then. Its number before the underlying keeps them apart.
SELECT s.* REPLACE (3 * snapshot_id + known_at AS snapshot_id, known_at || underlying AS underlying)
FROM delivered_snapshots s JOIN range(3) deliveries(known_at) ON delivery <= known_at
