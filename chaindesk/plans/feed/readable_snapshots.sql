-- The snapshots whose payload is valid JSON with an object of strikes.
SELECT * FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM chain_snapshots)
WHERE json_type(document, '$.data.oc') = 'OBJECT'
