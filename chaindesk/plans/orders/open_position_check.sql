-- Whether each list shows an open position.
-- uses: position_arrays
WITH counted AS (
    SELECT *, len(list_filter(elements, lambda e: lower(e ->> '$.positionType') IS DISTINCT FROM 'closed')) AS held
    FROM position_arrays
)
SELECT observation_id, account_id, observed_at,
       CASE WHEN NOT succeeded THEN 'HTTP_ERROR'
            WHEN payload IS NULL OR payload = '' OR json_type(document) = 'NULL' THEN 'FLAT'
            WHEN elements IS NULL THEN 'UNREADABLE'
            WHEN held > 0 THEN 'OPEN'
            ELSE 'FLAT' END AS state,
       (CASE state WHEN 'FLAT' THEN 0 WHEN 'OPEN' THEN held END)::INT AS open_positions
FROM counted
