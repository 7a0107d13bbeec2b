-- For tables that are stored as declared.
-- uses: raw_cells
WITH classified AS (
    SELECT *, upper(regexp_replace(raw_text, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS normalized, CASE
        WHEN raw_text IS NULL THEN 'null'
        WHEN normalized IN ('', 'NULL', 'NA') THEN 'placeholder'
        WHEN normalized = upper(column_name) THEN 'header'
        WHEN regexp_full_match(
            lower(raw_text),
            '[[:space:]]*[+-]?((\d+[.,]?\d*|[.,]\d+)(e[+-]?\d+)?|nan|inf|infinity)[[:space:]]*'
        ) THEN 'number'
        ELSE 'text'
    END AS kind
    FROM raw_cells
),
declared AS (
    SELECT 'raw_projects' AS source, column_name FROM (DESCRIBE raw_projects)
    UNION ALL
    SELECT 'raw_cpi', column_name FROM (DESCRIBE raw_cpi)
    UNION ALL
    SELECT 'raw_unemployment', column_name FROM (DESCRIBE raw_unemployment)
)
SELECT
    source,
    column_name,
    true AS type_ok,
    count(*) FILTER (kind = 'null') AS null_rows,
    count(*) FILTER (kind = 'placeholder') AS placeholder_rows,
    count(*) FILTER (kind = 'header') AS header_rows,
    count(*) FILTER (kind = 'number') AS number_rows,
    count(*) FILTER (kind = 'text') AS text_rows,
    max(length(raw_text))::INTEGER AS max_length
FROM declared
LEFT JOIN classified USING (source, column_name)
WHERE column_name <> '_airbyte_extracted_at'
GROUP BY source, column_name
