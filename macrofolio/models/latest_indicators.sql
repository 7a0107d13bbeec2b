-- uses: annual_readings
SELECT indicator, country_code, year, value, loaded_at, count(*) OVER same_key AS observations
FROM annual_readings
WINDOW same_key AS (PARTITION BY indicator, country_code, year)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, record_date DESC, value DESC) = 1
