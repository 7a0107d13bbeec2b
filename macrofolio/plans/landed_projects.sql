-- The imported documents in the shape of raw_projects.
-- uses: land_projects
SELECT * EXCLUDE (record_id) FROM land_projects
