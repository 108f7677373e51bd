-- Each recorded chain and day against the latest valid expiry list.
-- uses: nearest_expiry
WITH days AS (
    SELECT underlying, expiry, fetched_at::DATE AS trade_date, count(*) AS snapshots, min(fetched_at) AS began_at
    FROM chain_snapshots
    WHERE underlying IS NOT NULL AND expiry IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT * EXCLUDE (began_at), (
        SELECT last(l.nearest_expiry ORDER BY l.fetched_at, l.list_id) FROM nearest_expiry l
        WHERE l.status = 'OK' AND l.underlying = d.underlying AND l.fetched_at <= d.began_at
    ) AS listed_expiry
    FROM days d
)
SELECT *, CASE WHEN expiry < trade_date THEN 'EXPIRED' WHEN listed_expiry IS NULL THEN 'NO_LIST'
               WHEN expiry = listed_expiry THEN 'NEAREST' ELSE 'OTHER' END AS verdict
FROM listed
