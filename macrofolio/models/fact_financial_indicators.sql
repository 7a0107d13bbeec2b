-- uses: filed_indicators
SELECT
    md5(country_code) AS country_key,
    country_code,
    year,
    rates.value AS unemployment_rate,
    prices.value AS cpi_value,
    greatest(coalesce(rates.loaded_at, '1900-01-01'), coalesce(prices.loaded_at, '1900-01-01'))
        AS loaded_at
FROM (FROM filed_indicators WHERE is_price) prices
FULL JOIN (FROM filed_indicators WHERE NOT is_price) rates USING (country_code, year)
