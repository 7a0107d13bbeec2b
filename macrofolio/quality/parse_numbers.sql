WITH texts(source, column_name, raw_text, respelled) AS (
    SELECT 'raw_projects', 'orig_apprvd_useq_amnt', orig_apprvd_useq_amnt, orig_apprvd_useq_amnt
    FROM raw_projects
    UNION ALL
    SELECT 'raw_projects', 'loc_cntrprt', loc_cntrprt, loc_cntrprt FROM raw_projects
    UNION ALL
    SELECT 'raw_projects', 'totl_cost_orig', totl_cost_orig, translate(totl_cost_orig, ',', '.')
    FROM raw_projects
    UNION ALL
    SELECT 'raw_cpi', 'value', value, translate(value, ',', '.') FROM raw_cpi
    UNION ALL
    SELECT 'raw_unemployment', 'value', value, translate(value, ', ', '.') FROM raw_unemployment
)
SELECT
    source,
    column_name,
    raw_text,
    nullif(regexp_extract(
        lower(respelled),
        '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))[[:space:]]*$',
        1
    ), '')::DOUBLE AS number,
    count(*) AS row_count
FROM texts
WHERE raw_text IS NOT NULL
GROUP BY source, column_name, raw_text, respelled
