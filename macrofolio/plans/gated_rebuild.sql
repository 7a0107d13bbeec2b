-- uses: audit_sources, quarantine_and_build, mart_country_financial_risk
WITH runs(run, failed_tests, failures) AS (
    SELECT 1, 0, 0
    UNION ALL
    SELECT 2, count(*) FILTER (NOT passed)::INTEGER, sum(failures)::BIGINT FROM audit_sources
),
marts(built_by, risk_rows, risk_projects) AS (
    SELECT 1, count(*), ifnull(sum(total_projects_bid), 0)::BIGINT FROM quarantine_and_build
    UNION ALL
    SELECT 2, count(*), ifnull(sum(total_projects_bid), 0)::BIGINT FROM mart_country_financial_risk
)
SELECT
    run,
    if(failed_tests = 0, 'published', 'stopped') AS status,
    failed_tests,
    failures,
    risk_rows,
    risk_projects
FROM runs
JOIN marts ON built_by = if(failed_tests = 0, run, 1)
