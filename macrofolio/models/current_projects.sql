-- uses: project_loads
SELECT
    project_id,
    project_name,
    if(regexp_full_match(approval_year, '\d{4}'), approval_year, NULL)::INTEGER AS year,
    * EXCLUDE (project_id, project_name, approval_year) REPLACE (
        if(isfinite(amount_approved_usd), amount_approved_usd, NULL) AS amount_approved_usd,
        if(isfinite(local_counterpart_usd), local_counterpart_usd, NULL) AS local_counterpart_usd
    )
FROM project_loads
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY project_id)
