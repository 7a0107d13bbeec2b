-- uses: annual_readings, latest_indicators
WITH first_releases AS (
    FROM annual_readings
    QUALIFY row_number() OVER (
        PARTITION BY indicator, country_code, year ORDER BY loaded_at, record_date DESC, value DESC
    ) = 1
)
SELECT
    indicator,
    year,
    count(*) AS economies,
    count(*) FILTER (newest.value > oldest.value) AS revised_up,
    count(*) FILTER (newest.value < oldest.value) AS revised_down,
    avg(newest.loaded_at::DATE - oldest.loaded_at::DATE) FILTER (newest.value <> oldest.value)
        AS mean_days_to_revision
FROM first_releases oldest
JOIN latest_indicators newest USING (indicator, country_code, year)
GROUP BY ALL
