-- uses: annual_readings, latest_indicators
WITH known AS (
    SELECT as_of, indicator, country_code, year, value AS value_then
    FROM (
        SELECT *, unnest(['2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01'])::DATE AS as_of
        FROM annual_readings
    )
    WHERE loaded_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, indicator, country_code, year
        ORDER BY loaded_at DESC, record_date DESC, value DESC
    ) = 1
)
SELECT known.*, value AS value_now, count(*) OVER series AS years_known
FROM known
JOIN latest_indicators USING (indicator, country_code, year)
WINDOW series AS (PARTITION BY as_of, indicator, country_code)
QUALIFY year = max(year) OVER series
