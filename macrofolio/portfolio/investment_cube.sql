-- uses: current_projects
SELECT
    grouping(country_code, sector, year)::INTEGER AS level,
    country_code,
    sector,
    year,
    count(*) AS projects,
    count(*) FILTER (status = 'Implementación') AS active_projects,
    sum(total_cost_usd) AS investment,
    avg(total_cost_usd) AS avg_cost
FROM current_projects
GROUP BY CUBE (country_code, sector, year)
HAVING projects > 0
