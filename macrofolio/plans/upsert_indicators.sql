-- uses: latest_indicators, released_readings
SELECT
    indicator,
    country_code,
    year,
    if(sent.loaded_at > held.loaded_at, sent.value, ifnull(held.value, sent.value)) AS value,
    greatest(held.loaded_at, sent.loaded_at) AS loaded_at,
    held.value AS previous_value,
    CASE
        WHEN held.value IS NULL THEN 'inserted'
        WHEN sent.value IS NULL THEN 'untouched'
        WHEN sent.loaded_at <= held.loaded_at THEN 'stale'
        WHEN sent.value = held.value THEN 'confirmed'
        ELSE 'revised'
    END AS action
FROM latest_indicators held
FULL JOIN released_readings sent USING (indicator, country_code, year)
