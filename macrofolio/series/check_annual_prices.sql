-- uses: latest_indicators, monthly_inflation as months
SELECT
    country_code,
    year,
    value AS cpi_value,
    min(months.cpi_value) AS lowest_month,
    avg(months.cpi_value) AS mean_month,
    max(months.cpi_value) AS highest_month,
    value BETWEEN lowest_month / 1.05 AND highest_month * 1.05 AS consistent
FROM latest_indicators
JOIN months USING (country_code, year)
WHERE indicator = 'cpi'
GROUP BY country_code, year, value
HAVING count(*) = 12
