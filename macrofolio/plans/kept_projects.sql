-- The raw project rows that stay out of quarantine.
-- uses: coded_raw_projects as raw_projects, newest_raw_projects
SELECT * FROM newest_raw_projects
