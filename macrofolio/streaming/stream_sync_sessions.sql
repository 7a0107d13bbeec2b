WITH stamps(source, stamp) AS (
    SELECT 'raw_projects', _airbyte_extracted_at FROM raw_projects
    UNION ALL
    SELECT 'raw_cpi', _airbyte_extracted_at FROM raw_cpi
    UNION ALL
    SELECT 'raw_unemployment', _airbyte_extracted_at FROM raw_unemployment
),
starts AS (
    SELECT source, stamp AS started_at
    FROM stamps
    QUALIFY ifnull(
        stamp > lag(stamp) OVER (PARTITION BY source ORDER BY stamp) + INTERVAL 30 MINUTE, true
    )
)
SELECT stamps.source, started_at, max(stamp) AS ended_at, count(*) AS row_count
FROM stamps
ASOF JOIN starts ON stamps.source = starts.source AND stamp >= started_at
GROUP BY ALL
