-- uses: country_year_panel
WITH known AS (
    SELECT indicator, country_code, year, value
    FROM country_year_panel
    UNPIVOT (value FOR indicator IN (cpi_value AS cpi, unemployment_rate AS unemployment))
),
calendar AS (
    SELECT indicator, country_code, unnest(generate_series(min(year), max(year)))::INTEGER AS wanted
    FROM known
    GROUP BY indicator, country_code
),
bracketed AS (
    SELECT
        indicator,
        country_code,
        wanted,
        max({year: year, value: value}) FILTER (year <= wanted) AS a,
        min({year: year, value: value}) FILTER (year >= wanted) AS b
    FROM calendar
    JOIN known USING (indicator, country_code)
    GROUP BY ALL
)
SELECT indicator, country_code, wanted AS year, CASE
    WHEN a.year = wanted THEN a.value
    WHEN indicator = 'cpi'
        THEN a.value * pow(b.value / a.value, (wanted - a.year) / (b.year - a.year))
    ELSE (a.value * (b.year - wanted) + b.value * (wanted - a.year)) / (b.year - a.year)
END AS value, a.year <> wanted AS filled
FROM bracketed
