-- The newest imported document of each project id.
-- uses: landed_projects as raw_projects, newest_raw_projects
SELECT * FROM newest_raw_projects
