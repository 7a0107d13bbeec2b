-- uses: country_year_panel
WITH points AS (
    SELECT country_code, unemployment_rate AS x, inflation_pct AS y
    FROM country_year_panel
    WHERE x IS NOT NULL AND y IS NOT NULL
),
slopes AS (
    SELECT country_code, median((b.y - a.y) / (b.x - a.x)) AS slope
    FROM points a
    JOIN points b USING (country_code)
    WHERE a.x < b.x
    GROUP BY country_code
)
SELECT country_code, count(*) AS years, slope, median(y - slope * x) AS intercept
FROM points
LEFT JOIN slopes USING (country_code)
GROUP BY country_code, slope
HAVING years >= 5
