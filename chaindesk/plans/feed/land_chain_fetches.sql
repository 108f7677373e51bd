-- The outcome of every feed reply.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(trim(expiry_text, ' '), '\d{4}-\d{2}-\d{2}')
                   THEN try_cast(trim(expiry_text, ' ') AS DATE) END AS expiry
    FROM chain_fetches
), judged AS (
    SELECT *, CASE
        WHEN underlying IS NULL OR expiry IS NULL OR fetched_at IS NULL THEN 'INCOMPLETE'
        WHEN isodow(fetched_at) > 5 OR fetched_at::TIME NOT BETWEEN TIME '09:15:00' AND TIME '15:30:00'
            THEN 'MARKET_CLOSED'
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'HTTP_ERROR'
        WHEN fetched_at::TIME >= TIME '15:30:00' THEN 'PAST_CUTOFF'
        ELSE 'LANDED' END AS outcome
    FROM dated
)
SELECT fetch_id, underlying, expiry, fetched_at::DATE AS trade_date, outcome,
       outcome = 'LANDED' AND fetched_at::TIME < TIME '14:30:00' AS may_order,
       CASE WHEN outcome = 'LANDED' THEN strlen(payload) END AS payload_bytes
FROM judged
