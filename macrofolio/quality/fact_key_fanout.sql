-- uses: filed_indicators, fact_financial_indicators
SELECT
    country_code,
    year,
    count(*) FILTER (is_price) AS cpi_rows,
    count(*) FILTER (NOT is_price) AS unemployment_rows,
    fact_rows,
    count(DISTINCT (is_price, value)) > count(DISTINCT is_price) AS conflicting
FROM filed_indicators
JOIN (
    SELECT country_code, year, count(*) AS fact_rows FROM fact_financial_indicators GROUP BY ALL
) USING (country_code, year)
GROUP BY ALL
HAVING cpi_rows > 1 OR unemployment_rows > 1
