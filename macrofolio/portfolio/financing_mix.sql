-- uses: current_projects
SELECT
    country_code,
    operation_type,
    count(*) AS projects,
    count(parts) AS complete_projects,
    sum(amount_approved_usd) FILTER (parts IS NOT NULL) AS approved_usd,
    sum(local_counterpart_usd) FILTER (parts IS NOT NULL) AS counterpart_usd,
    sum(total_cost_usd) FILTER (parts IS NOT NULL) AS cost_usd,
    if(cost_usd > 0, counterpart_usd / cost_usd, NULL) AS counterpart_share,
    count(*) FILTER (abs(parts - total_cost_usd) > 1.005) AS unbalanced_projects
FROM (SELECT *, amount_approved_usd + local_counterpart_usd AS parts FROM current_projects)
GROUP BY country_code, operation_type
