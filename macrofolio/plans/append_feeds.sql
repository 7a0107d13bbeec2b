-- uses: land_projects, land_indicators
SELECT 'raw_projects' AS table_name, count(*) AS appended_rows FROM land_projects
UNION ALL
SELECT 'raw_cpi', count(*) FROM land_indicators WHERE dataset = 'cpi'
UNION ALL
SELECT 'raw_unemployment', count(*) FROM land_indicators WHERE dataset = 'unemployment'
UNION ALL
SELECT 'quarantine_project_documents', count(DISTINCT record_id)
FROM project_documents ANTI JOIN land_projects USING (record_id)
UNION ALL
SELECT 'quarantine_indicator_lines', count(DISTINCT line_id)
FROM indicator_lines ANTI JOIN land_indicators USING (line_id)
