-- uses: current_projects
SELECT
    country_code,
    operation_type,
    count(*) FILTER (days >= 0) AS projects,
    count(*) FILTER (days < 0) AS signed_early,
    avg(days) FILTER (days >= 0) AS mean_days,
    quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, signature_date::DATE - approval_date::DATE AS days FROM current_projects)
WHERE days IS NOT NULL
GROUP BY ALL
