-- uses: yearly_investment
WITH calendar AS (
    SELECT country_code, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM yearly_investment
    GROUP BY country_code
),
every_year AS (
    SELECT country_code, year, ifnull(projects, 0) AS projects, ifnull(investment, 0) AS investment
    FROM calendar
    LEFT JOIN yearly_investment USING (country_code, year)
)
SELECT
    *,
    sum(investment) OVER years AS cumulative_investment,
    CASE
        WHEN lag(investment) OVER years > 0 THEN (investment / lag(investment) OVER years - 1) * 100
    END AS growth_pct
FROM every_year
WINDOW years AS (PARTITION BY country_code ORDER BY year)
