WITH labels AS (
    SELECT column_name, label, date_trunc('week', _airbyte_extracted_at)::DATE AS load_week
    FROM raw_projects
    UNPIVOT INCLUDE NULLS (
        label FOR column_name IN (
            cntry_cd, publc_sts_nm, sector_nm, opertyp_nm, envmntl_clssfctn_cd
        )
    )
),
shares AS (
    SELECT DISTINCT
        *,
        count(*) OVER (PARTITION BY column_name, load_week) AS row_count,
        count(*) OVER (PARTITION BY column_name, load_week, label) AS in_week,
        count(*) OVER same_label / count(*) OVER (PARTITION BY column_name) AS usual_share,
        min(load_week) OVER same_label AS first_week
    FROM labels
    WINDOW same_label AS (PARTITION BY column_name, label)
)
SELECT
    column_name,
    load_week,
    row_count,
    count(*) FILTER (first_week = load_week) AS new_labels,
    sum(greatest(in_week / row_count - usual_share, 0)) AS drift
FROM shares
GROUP BY ALL
