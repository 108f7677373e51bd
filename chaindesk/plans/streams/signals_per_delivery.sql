-- For each delivery, all signals stored by then, each as the first delivery that gave it did.
-- uses: snapshots_per_delivery AS chain_snapshots, leg_signals
WITH firsts AS (
    FROM leg_signals
    QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY floor(snapshot_id / 3), strike_position, side)
)
SELECT s.* REPLACE (
    row_number() OVER (ORDER BY floor(snapshot_id / 3), strike_position, side, known_at) AS signal_id,
    floor(snapshot_id / 3)::BIGINT AS snapshot_id, known_at || underlying[2:] AS underlying
)
FROM firsts s JOIN range(3) deliveries(known_at) ON underlying[1]::INT <= known_at
