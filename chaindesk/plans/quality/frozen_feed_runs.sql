-- The runs of equal payloads that span at least three fetch times.
SELECT first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id, underlying, expiry,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS snapshots
FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying, expiry ORDER BY fetched_at, snapshot_id)
            - row_number() OVER (PARTITION BY underlying, expiry, payload ORDER BY fetched_at, snapshot_id) AS run
    FROM chain_snapshots
    WHERE underlying IS NOT NULL AND expiry IS NOT NULL AND fetched_at IS NOT NULL AND payload IS NOT NULL
)
GROUP BY underlying, expiry, fetched_at::DATE, payload, run
HAVING count(DISTINCT fetched_at) >= 3
