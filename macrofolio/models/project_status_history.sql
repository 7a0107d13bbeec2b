-- uses: project_loads
WITH changes AS (
    FROM project_loads
    WINDOW loads AS (PARTITION BY project_id ORDER BY loaded_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER loads
        OR total_cost_usd IS DISTINCT FROM lag(total_cost_usd) OVER loads
)
SELECT
    project_id,
    (row_number() OVER versions)::INTEGER AS version,
    status,
    total_cost_usd,
    loaded_at AS valid_from,
    lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY project_id ORDER BY loaded_at)
