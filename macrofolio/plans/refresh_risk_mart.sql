-- uses: mart_country_financial_risk, filed_indicators, filed_projects
SELECT mart.*, last_load >= TIMESTAMP '2025-11-24' AS refreshed
FROM mart_country_financial_risk mart
JOIN (
    SELECT country_code, year, max(loaded_at) AS last_load
    FROM (
        SELECT country_code, year, loaded_at FROM filed_indicators
        UNION ALL
        SELECT country_code, approval_year, loaded_at FROM filed_projects
    )
    GROUP BY ALL
) USING (country_code, year)
