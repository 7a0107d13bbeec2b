-- uses: current_projects
WITH RECURSIVE projects AS MATERIALIZED (
    SELECT
        *,
        nullif(trim(regexp_replace(upper(project_name), '[[:space:]]+', ' ', 'g'), ' '), '') AS name
    FROM current_projects
),
links(a, b) AS MATERIALIZED (
    SELECT one.project_id, other.project_id
    FROM projects one
    JOIN projects other USING (country_code, year, name)
    UNION
    SELECT one.project_id, other.project_id
    FROM projects one
    JOIN projects other USING (country_code, year, approval_date, subsector, total_cost_usd)
    WHERE total_cost_usd > 0
),
reached(project_id, partner) AS (
    SELECT a, b FROM links WHERE a <> b
    UNION
    SELECT project_id, b FROM reached JOIN links ON a = partner
)
SELECT project_id, country_code, year, min(partner) AS group_id, count(*) AS group_size
FROM reached
JOIN projects USING (project_id)
GROUP BY ALL
