-- uses: current_projects, country_year_panel
SELECT
    project_id,
    project.country_code,
    project.year,
    total_cost_usd,
    max(panel.year) FILTER (panel.cpi_value IS NOT NULL) AS cpi_year,
    arg_max(panel.cpi_value, panel.year) AS cpi_value,
    max(panel.year) FILTER (panel.unemployment_rate IS NOT NULL) AS unemployment_year,
    arg_max(panel.unemployment_rate, panel.year) AS unemployment_rate
FROM current_projects project
LEFT JOIN country_year_panel panel
    ON panel.country_code = project.country_code AND panel.year <= project.year
GROUP BY ALL
