-- uses: landed_projects as raw_projects, landed_cpi as raw_cpi
-- uses: landed_unemployment as raw_unemployment, land_indicators, audit_sources
-- uses: fact_financial_indicators, mart_country_financial_risk
WITH steps(step, attempt, row_count, after_failed_audit) AS (
    SELECT 'land_projects', 1, count(*), 'done' FROM raw_projects
    UNION ALL
    SELECT 'land_indicators', 1, count(*), 'done' FROM land_indicators
    UNION ALL
    SELECT 'audit', 1, count(*), 'failed' FROM audit_sources WHERE NOT passed
    UNION ALL
    SELECT 'build', 2, count(*), 'skipped' FROM fact_financial_indicators
    UNION ALL
    SELECT 'publish', 2, count(*), 'skipped' FROM mart_country_financial_risk
),
outcomes AS (
    SELECT *, if((SELECT bool_and(passed) FROM audit_sources), 'done', after_failed_audit) AS status
    FROM steps
)
SELECT
    step,
    status,
    if(status = 'done', attempt, NULL) AS attempt,
    if(status = 'skipped', NULL, row_count) AS row_count
FROM outcomes
