-- uses: filed_projects
SELECT
    country_code,
    approval_year,
    count(*) FILTER (project_id IS NOT NULL) AS total_projects_bid,
    sum(total_cost_usd) AS total_investment_bid,
    total_investment_bid / count(*) AS avg_project_cost_bid,
    count(*) FILTER (status = 'Implementación') AS active_projects
FROM filed_projects
GROUP BY country_code, approval_year
