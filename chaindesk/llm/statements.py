"""DuckDB queries for the corpus jobs that can be expressed in SQL. They read views named after the input tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

EXACT_DUPLICATES = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
judged AS (SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text
FROM judged
GROUP BY doc_id
"""
