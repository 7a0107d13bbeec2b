-- uses: current_projects, country_year_panel
SELECT
    sector,
    environmental_category,
    count(*) AS active_projects,
    sum(amount_approved_usd) AS exposure_usd,
    ifnull(sum(amount_approved_usd) FILTER (risk IS NULL), 0) AS unrated_usd,
    weighted_avg(risk, amount_approved_usd) AS weighted_risk
FROM current_projects
LEFT JOIN (
    SELECT country_code, arg_max(risk_index, year) AS risk FROM country_year_panel GROUP BY ALL
) USING (country_code)
WHERE status = 'Implementación' AND amount_approved_usd > 0
GROUP BY sector, environmental_category
