-- uses: newest_raw_projects, incoming_projects
SELECT * EXCLUDE (incoming), CASE
    WHEN count(*) OVER project = 1 THEN if(incoming, 'inserted', 'untouched')
    ELSE if(incoming, 'updated', 'stale')
END AS action
FROM (
    SELECT *, false AS incoming FROM newest_raw_projects
    UNION ALL
    SELECT *, true FROM incoming_projects
)
WINDOW project AS (PARTITION BY oper_num)
QUALIFY row_number() OVER (project ORDER BY _airbyte_extracted_at DESC, incoming) = 1
