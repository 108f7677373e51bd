-- The first snapshot of each chain and minute.
SELECT underlying, expiry, date_trunc('minute', fetched_at) AS minute_start, snapshot_id, fetched_at,
       count(*) OVER (PARTITION BY underlying, expiry, minute_start) - 1 AS dropped
FROM chain_snapshots
WHERE underlying IS NOT NULL AND expiry IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY underlying, expiry, minute_start ORDER BY fetched_at, snapshot_id) = 1
