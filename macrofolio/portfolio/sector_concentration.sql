-- uses: current_projects
WITH sectors AS (
    SELECT
        country_code,
        year,
        sector,
        sum(total_cost_usd) AS amount,
        amount / sum(amount) OVER cell AS part,
        max(amount) OVER cell / sum(amount) OVER cell AS greatest_part
    FROM current_projects
    WHERE year IS NOT NULL AND total_cost_usd > 0 AND sector <> ''
    GROUP BY country_code, year, sector
    WINDOW cell AS (PARTITION BY country_code, year)
)
SELECT
    country_code,
    year,
    sum(amount) AS investment,
    count(*) AS sectors,
    sum(part * part) AS concentration,
    min(sector) FILTER (greatest_part - part <= 1e-12) AS top_sector,
    max(part) AS top_share
FROM sectors
GROUP BY ALL
