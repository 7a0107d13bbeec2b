-- uses: judged_indicators
SELECT country_name, country_code, year, record_date, value AS cpi_value, loaded_at
FROM judged_indicators
WHERE is_price AND reason IS NULL
