-- uses: latest_indicators
SELECT
    indicator,
    country_code,
    lag(year) OVER series + 1 AS gap_start,
    year - 1 AS gap_end,
    year - gap_start AS missing_years,
    lag(value) OVER series AS value_before,
    value AS value_after
FROM latest_indicators
WINDOW series AS (PARTITION BY indicator, country_code ORDER BY year)
QUALIFY missing_years > 0
