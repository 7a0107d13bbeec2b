-- uses: current_projects, country_year_panel, dim_countries
SELECT
    members.country_name,
    country_code,
    year,
    unemployment_rate,
    inflation_pct,
    risk_index,
    count(project_id) AS projects,
    count(*) FILTER (status = 'Implementación') AS active_projects,
    ifnull(sum(total_cost_usd), 0) AS investment
FROM country_year_panel
FULL JOIN (FROM current_projects WHERE year IS NOT NULL) USING (country_code, year)
JOIN dim_countries members USING (country_code)
GROUP BY ALL
