-- uses: country_year_panel
SELECT
    country_code,
    year,
    cpi_value,
    first_value(year) OVER nearest AS base_year,
    cpi_value / first_value(cpi_value) OVER nearest * 100 AS rebased_cpi
FROM country_year_panel
WHERE cpi_value IS NOT NULL
WINDOW nearest AS (PARTITION BY country_code ORDER BY abs(year - 2015), year)
