-- The staged projects that count in the totals, under their normalized country and year.
-- uses: stg_projects
SELECT * REPLACE (
    upper(regexp_replace(country_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS country_code,
    upper(regexp_replace(approval_year, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS approval_year
)
FROM stg_projects
WHERE stg_projects.approval_year LIKE '____'
