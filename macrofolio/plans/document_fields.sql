-- The last occurrence of each top-level field of each readable document. A document without
-- fields has one row with a null field.
WITH readable AS MATERIALIZED (
    SELECT DISTINCT record_id, body, emitted_at
    FROM project_documents
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
)
SELECT record_id, emitted_at, entry.key AS field, entry.type AS kind, entry.value ->> '$' AS content
FROM readable
LEFT JOIN json_each(readable.body) entry ON true
QUALIFY row_number() OVER (PARTITION BY record_id, entry.key ORDER BY entry.id DESC) = 1
