-- uses: current_projects
SELECT
    country_code,
    year,
    (row_number() OVER (cell ORDER BY total_cost_usd DESC, project_id))::INTEGER AS position,
    project_id,
    project_name,
    total_cost_usd,
    CASE
        WHEN sum(total_cost_usd) OVER cell > 0 THEN total_cost_usd / sum(total_cost_usd) OVER cell
    END AS share
FROM current_projects
WHERE year IS NOT NULL
WINDOW cell AS (PARTITION BY country_code, year)
QUALIFY position <= 10
