-- uses: project_status_history as versions
SELECT
    earlier.status AS from_status,
    later.status AS to_status,
    count(*) AS transitions,
    count(*) FILTER (later.total_cost_usd > earlier.total_cost_usd) AS cost_increases,
    count(*) FILTER (later.total_cost_usd < earlier.total_cost_usd) AS cost_cuts,
    sum(later.total_cost_usd - earlier.total_cost_usd) AS cost_change_usd
FROM versions earlier
JOIN versions later ON later.project_id = earlier.project_id AND later.version = earlier.version + 1
GROUP BY ALL
