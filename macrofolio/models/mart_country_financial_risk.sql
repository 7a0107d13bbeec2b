-- uses: dim_countries, fact_financial_indicators, project_totals
SELECT
    country_name,
    country_code,
    year,
    unemployment_rate,
    cpi_value,
    totals.* EXCLUDE (country_code, year),
    ifnull(unemployment_rate * 0.4, 0) + ifnull(cpi_value / 100 * 0.6, 0) AS simple_risk_index
FROM dim_countries
JOIN fact_financial_indicators USING (country_code)
LEFT JOIN project_totals totals(country_code, year) USING (country_code, year)
