SELECT * FROM raw_projects WHERE cntry_cd IS NOT NULL
