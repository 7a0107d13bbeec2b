-- uses: current_projects
WITH spellings AS (
    SELECT
        column_name,
        label,
        count(*) AS projects,
        regexp_replace(strip_accents(label), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS bare
    FROM current_projects
    UNPIVOT (label FOR column_name IN (status, sector, subsector, operation_type))
    GROUP BY column_name, label
)
SELECT * EXCLUDE bare, first_value(label) OVER (
    PARTITION BY column_name, trim(regexp_replace(upper(bare), '[[:space:]]+', ' ', 'g'), ' ')
    ORDER BY projects DESC, label DESC
) AS usual_label
FROM spellings
