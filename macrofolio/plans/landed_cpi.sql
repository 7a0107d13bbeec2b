-- The imported price lines in the shape of raw_cpi.
-- uses: land_indicators
SELECT name AS country_name, code AS iso, period, date, value, _airbyte_extracted_at
FROM land_indicators
WHERE dataset = 'cpi'
