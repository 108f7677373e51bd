-- Position lists with their elements, which are null unless the payload is a JSON array of objects.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM position_lists
)
SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
       CASE WHEN json_type(document) = 'ARRAY'
             AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
            THEN json_extract(document, '$[*]') END AS elements
FROM documents
