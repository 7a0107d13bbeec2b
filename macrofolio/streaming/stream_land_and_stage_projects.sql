-- uses: land_projects as raw_projects, judged_projects
SELECT record_id, unnest(staged) FROM judged_projects WHERE reason IS NULL
