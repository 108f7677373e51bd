-- The failed sends by day and reason.
WITH sends AS (
    SELECT *, sent_at::DATE AS trade_date, count(*) OVER (PARTITION BY trade_date) AS day_sends,
           CASE WHEN json_valid(response_payload) THEN response_payload::JSON END AS document,
           CASE WHEN json_type(document, '$.errorCode') = 'VARCHAR'
                THEN nullif(upper(trim(document ->> '$.errorCode', ' ')), '') END AS code
    FROM order_sends
    WHERE sent_at IS NOT NULL
)
SELECT trade_date, if(http_status IS NULL, 'NO_REPLY', coalesce(code, 'HTTP_' || http_status)) AS reason,
       count(*) AS failures, count(DISTINCT account_id) AS accounts, count(*) / max(day_sends) AS share
FROM sends
WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
GROUP BY 1, 2
