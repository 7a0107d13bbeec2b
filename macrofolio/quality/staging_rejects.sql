-- uses: judged_projects, judged_indicators
SELECT source, reason, raw_code, raw_name, raw_period, raw_value, loaded_at
FROM judged_indicators
WHERE reason IS NOT NULL
UNION ALL
SELECT 'raw_projects', reason, cntry_cd, cntry_nm, apprvl_dt, totl_cost_orig, staged.loaded_at
FROM judged_projects
WHERE reason IS NOT NULL
