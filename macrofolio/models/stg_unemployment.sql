-- uses: judged_indicators
SELECT country_name, country_code, year, record_date, value AS unemployment_rate, loaded_at
FROM judged_indicators
WHERE NOT is_price AND reason IS NULL
