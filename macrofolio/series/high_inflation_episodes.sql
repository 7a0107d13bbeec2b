-- uses: country_year_panel
WITH high AS (FROM country_year_panel WHERE inflation_pct >= 20),
calm AS (FROM country_year_panel WHERE ifnull(inflation_pct < 20, true))
SELECT
    high.country_code,
    calm.year + 1 AS start_year,
    max(high.year) AS end_year,
    max(high.year) - calm.year AS years,
    first(high.year ORDER BY high.inflation_pct DESC, high.year) AS peak_year,
    max(high.inflation_pct) AS peak_pct,
    (arg_max(high.cpi_value, high.year) / calm.cpi_value - 1) * 100 AS cumulative_pct
FROM high
ASOF JOIN calm ON high.country_code = calm.country_code AND high.year > calm.year
GROUP BY high.country_code, calm.year, calm.cpi_value
