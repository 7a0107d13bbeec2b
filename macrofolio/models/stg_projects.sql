-- uses: judged_projects
SELECT unnest(staged) FROM judged_projects WHERE reason IS NULL
