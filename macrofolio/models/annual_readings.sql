-- The staged observations with a finite value and a numeric year.
-- uses: judged_indicators
SELECT
    indicator,
    country_code,
    try_cast(regexp_extract(year, '\d{4}') AS INTEGER) AS year,
    record_date,
    value,
    loaded_at
FROM judged_indicators judged
WHERE reason IS NULL AND isfinite(value) AND regexp_full_match(judged.year, '\p{Zs}*\d{4}\p{Zs}*')
