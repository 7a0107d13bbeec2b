-- uses: landed_projects
SELECT * FROM raw_projects
UNION ALL BY NAME
SELECT * FROM landed_projects
