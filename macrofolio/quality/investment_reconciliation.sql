-- uses: judged_projects, dim_countries, mart_country_financial_risk
WITH projects AS (
    SELECT
        reason,
        staged.country_code,
        staged.approval_year,
        upper(regexp_replace(staged.approval_year, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS year,
        staged.total_cost_usd AS cost
    FROM judged_projects
),
traced AS (
    SELECT cost, mart_rows, CASE
        WHEN cost IS NULL THEN 'bad_cost'
        WHEN reason IS NOT NULL THEN 'bad_code'
        WHEN length(approval_year) IS DISTINCT FROM 4 THEN 'bad_year'
        WHEN country_code NOT IN (SELECT country_code FROM dim_countries) THEN 'unmapped_country'
        WHEN mart_rows IS NULL THEN 'no_indicators'
        ELSE 'reported'
    END AS outcome
    FROM projects
    LEFT JOIN (
        SELECT country_code, year, count(*) AS mart_rows
        FROM mart_country_financial_risk
        GROUP BY ALL
    ) USING (country_code, year)
)
SELECT
    outcome,
    count(*) AS row_count,
    sum(cost) AS total_cost_usd,
    sum(cost * mart_rows) FILTER (outcome = 'reported') AS mart_cost_usd
FROM traced
GROUP BY outcome
