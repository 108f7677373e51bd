-- The stretches of consecutive lists in which a security is open.
-- uses: position_arrays, open_position_check
WITH kept AS (
    FROM position_arrays
    WHERE account_id IS NOT NULL AND observed_at IS NOT NULL
      AND observation_id IN (SELECT observation_id FROM open_position_check WHERE state IN ('OPEN', 'FLAT'))
    QUALIFY observation_id = max(observation_id) OVER (PARTITION BY account_id, observed_at)
), numbered AS (
    SELECT *, row_number() OVER in_order AS list_no, lead(observed_at) OVER in_order AS next_at
    FROM kept
    WINDOW in_order AS (PARTITION BY account_id ORDER BY observed_at)
), sightings AS (
    SELECT DISTINCT account_id, e ->> '$.securityId' AS security_id, observed_at, next_at, list_no
    FROM (SELECT account_id, observed_at, next_at, list_no, unnest(elements) AS e FROM numbered)
    WHERE json_type(e, '$.securityId') = 'VARCHAR' AND lower(e ->> '$.positionType') IS DISTINCT FROM 'closed'
)
SELECT account_id, security_id, min(observed_at) AS opened_at, max(observed_at) AS last_open_at,
       last(next_at ORDER BY list_no) AS closed_at, count(*) AS sightings
FROM (
    SELECT *, list_no - row_number() OVER (PARTITION BY account_id, security_id ORDER BY list_no) AS run FROM sightings
)
GROUP BY account_id, security_id, run
