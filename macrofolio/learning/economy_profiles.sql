-- The recent medians of each economy that has five years of both measures.
-- uses: country_year_panel
SELECT
    country_code,
    median(unemployment_rate) AS median_unemployment,
    median(inflation_pct) AS median_inflation
FROM country_year_panel
WHERE year >= 2016
GROUP BY country_code
HAVING count(unemployment_rate) >= 5 AND count(inflation_pct) >= 5
