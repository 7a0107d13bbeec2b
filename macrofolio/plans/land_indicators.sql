WITH split AS (
    SELECT DISTINCT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written
    FROM indicator_lines
    WHERE dataset IN ('cpi', 'unemployment')
),
unquoted AS (
    SELECT *, [
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN written
    ] AS fields
    FROM split
    WHERE len(written) = 5 AND array_to_string(written, ',') = line
)
SELECT
    line_id,
    dataset,
    fields[1] AS name,
    fields[2] AS code,
    fields[3] AS period,
    fields[4] AS date,
    fields[5] AS value,
    emitted_at AS _airbyte_extracted_at
FROM unquoted
