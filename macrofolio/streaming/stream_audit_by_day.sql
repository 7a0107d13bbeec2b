-- uses: judged_projects, judged_indicators
SELECT
    source,
    loaded_at::DATE AS load_day,
    count(*) AS row_count,
    count(*) - count(required) AS null_rows,
    count(reason) AS rejected_rows,
    count(*) = count(required) AS passed
FROM (
    SELECT source, loaded_at, raw_name AS required, reason FROM judged_indicators
    UNION ALL
    SELECT 'raw_projects', staged.loaded_at, oper_num || cntry_cd, reason FROM judged_projects
)
GROUP BY ALL
