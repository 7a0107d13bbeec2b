-- uses: judged_indicators
SELECT indicator, country_name, country_code, year, record_date, value, loaded_at
FROM judged_indicators
WHERE reason IS NULL
