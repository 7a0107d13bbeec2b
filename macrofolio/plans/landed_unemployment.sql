-- The imported unemployment lines in the shape of raw_unemployment.
-- uses: land_indicators
SELECT name AS country, code AS isoalpha3, period, date, value, _airbyte_extracted_at
FROM land_indicators
WHERE dataset = 'unemployment'
