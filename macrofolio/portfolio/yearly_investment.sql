-- The number and summed cost of current projects per country and year.
-- uses: current_projects
SELECT country_code, year, count(*) AS projects, sum(total_cost_usd) AS investment
FROM current_projects
WHERE year IS NOT NULL
GROUP BY ALL
