-- Every raw indicator row with its staged values, and the reason if staging drops it.
-- uses: parse_numbers, parse_dates, harmonize_country_codes
WITH raw(source, raw_name, raw_code, raw_period, raw_date, raw_value, loaded_at) AS (
    SELECT 'raw_cpi', country_name, iso, period, date, value, _airbyte_extracted_at FROM raw_cpi
    UNION ALL
    SELECT 'raw_unemployment', country, isoalpha3, period, date, value, _airbyte_extracted_at
    FROM raw_unemployment
),
read AS (
    SELECT
        raw.*,
        raw.source = 'raw_cpi' AS is_price,
        regexp_replace(raw_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS bare_name,
        regexp_replace(raw.raw_code, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS bare_code,
        ifnull(country.country_name, if(is_price, raw_name, bare_name)) AS country_name,
        country.country_code,
        CASE
            WHEN regexp_full_match(raw_period, '\d{4}') THEN raw_period
            WHEN contains(raw_date, '/') THEN ifnull(string_split(raw_date, '/')[3], '')
            WHEN is_price THEN regexp_replace(raw_period, '\D', '', 'g')
            ELSE regexp_extract(raw_period, '\d{4}')
        END AS year,
        dates.parsed AS record_date,
        numbers.number AS value
    FROM raw
    LEFT JOIN harmonize_country_codes country
        ON country.source = raw.source AND country.raw_code = raw.raw_code
    LEFT JOIN parse_dates dates ON dates.source = raw.source AND dates.raw_text = raw_date
    LEFT JOIN parse_numbers numbers ON numbers.source = raw.source AND numbers.raw_text = raw_value
)
SELECT *, if(is_price, 'cpi', 'unemployment') AS indicator, CASE
    WHEN ifnull(bare_code, '') = '' THEN 'code'
    WHEN is_price AND upper(bare_code) IN ('NULL', 'NA', 'COUNTRY_CODE', 'ISO') THEN 'code'
    WHEN raw_name IS NULL THEN 'name'
    WHEN is_price AND upper(bare_name) IN ('COUNTRY_NAME', 'VALOR', 'NOMBRE_PAIS') THEN 'name'
    WHEN value IS NULL THEN 'value'
    WHEN year IS NULL THEN 'year'
    WHEN is_price AND length(year) <> 4 THEN 'year'
    WHEN NOT is_price AND NOT regexp_full_match(year, '\p{Zs}*[-+\d]\d{3}\p{Zs}*') THEN 'year'
END AS reason
FROM read
