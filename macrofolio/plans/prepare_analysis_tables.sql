-- uses: current_projects, latest_indicators, country_year_panel
SELECT *
FROM (
    SELECT 'current_projects', count(*), count(DISTINCT country_code) FROM current_projects
    UNION ALL
    SELECT 'latest_indicators', count(*), count(DISTINCT country_code) FROM latest_indicators
    UNION ALL
    SELECT 'panel', count(*), count(DISTINCT country_code) FROM country_year_panel
) models(model, row_count, country_count)
