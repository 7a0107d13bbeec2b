-- uses: project_totals
SELECT * FROM project_totals
