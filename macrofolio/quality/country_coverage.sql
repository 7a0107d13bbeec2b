-- uses: dim_countries, latest_indicators, current_projects
SELECT
    country_code,
    dataset,
    min(year) AS first_year,
    max(year) AS last_year,
    count(DISTINCT year) AS years_covered,
    11 - count(DISTINCT year) FILTER (year BETWEEN 2016 AND 2026) AS recent_years_missing,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT country_code, unnest(['cpi', 'unemployment', 'projects']) AS dataset FROM dim_countries
)
LEFT JOIN (
    SELECT indicator AS dataset, country_code, year, loaded_at FROM latest_indicators
    UNION ALL
    SELECT 'projects', country_code, year, loaded_at FROM current_projects WHERE year IS NOT NULL
) USING (country_code, dataset)
GROUP BY ALL
