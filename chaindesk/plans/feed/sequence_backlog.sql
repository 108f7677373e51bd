-- Each pending snapshot's place in its chain's queue.
-- uses: pending_snapshots
SELECT snapshot_id, underlying, expiry, fetched_at,
       row_number() OVER (PARTITION BY underlying, expiry ORDER BY fetched_at NULLS FIRST, snapshot_id) AS queue_no,
       count(*) OVER (PARTITION BY underlying, expiry) AS queue_length,
       EXISTS (
           FROM pending_snapshots o
           WHERE o.underlying IS NOT DISTINCT FROM s.underlying AND o.expiry IS NOT DISTINCT FROM s.expiry
             AND o.snapshot_id < s.snapshot_id AND o.fetched_at > s.fetched_at
       ) AS arrived_late
FROM pending_snapshots s
