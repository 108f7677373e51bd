-- The earliest date of every valid expiry list.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM expiry_lists
), parsed AS (
    SELECT *, list_transform(
        json_extract_string(document, '$.data[*]'),
        lambda d: CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_cast(d AS DATE) END
    ) AS dates
    FROM documents
)
SELECT list_id, underlying, fetched_at,
       CASE WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'INVALID'
            WHEN len(dates) = 0 THEN 'EMPTY'
            WHEN list_count(dates) = len(dates) THEN 'OK'
            ELSE 'INVALID' END AS status,
       CASE WHEN status = 'OK' THEN list_min(dates) END AS nearest_expiry
FROM parsed
