-- The verdict on every order attempt.
WITH entries AS (
    SELECT *, route_key = 2 AND (CASE WHEN json_valid(payload) THEN payload END ->> '$.orderId') IS NOT NULL AS accepts
    FROM journal_entries
    WHERE route_key IN (1, 2, 3) AND account_id IS NOT NULL AND signal_id IS NOT NULL AND recorded_at IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY account_id, signal_id, recorded_at, route_key)
), numbered AS (
    SELECT *, count(*) FILTER (route_key = 1) OVER (
        PARTITION BY account_id, signal_id ORDER BY recorded_at, route_key
    ) AS attempt
    FROM entries
)
SELECT account_id, signal_id, attempt::INT AS attempt_no, min(recorded_at) AS started_at,
       count(*) FILTER (route_key = 2) AS responses, count(*) FILTER (route_key = 3) AS trades,
       CASE WHEN attempt = 0 THEN 'NO_REQUEST'
            WHEN responses = 0 THEN 'NO_RESPONSE'
            WHEN bool_or(accepts) AND trades > 0 THEN 'TRADED'
            WHEN bool_or(accepts) THEN 'TRADE_MISSING'
            WHEN trades > 0 THEN 'TRADE_UNCONFIRMED'
            ELSE 'REFUSED' END AS verdict
FROM numbered
GROUP BY account_id, signal_id, attempt
