-- uses: dim_countries, current_projects, country_year_panel
WITH invested AS (
    SELECT
        country_code,
        dim_countries.country_name,
        count(project_id) AS projects,
        ifnull(sum(total_cost_usd), 0) AS investment
    FROM dim_countries
    LEFT JOIN (FROM current_projects WHERE year >= 2016) USING (country_code)
    GROUP BY ALL
)
SELECT
    invested.*,
    investment / (SELECT nullif(sum(investment), 0) FROM invested) AS investment_share,
    stddev_samp(inflation_pct) AS inflation_volatility,
    stddev_samp(unemployment_rate) AS unemployment_volatility,
    avg(risk_index) AS mean_risk_index
FROM invested
LEFT JOIN (FROM country_year_panel WHERE year >= 2016) USING (country_code)
GROUP BY ALL
