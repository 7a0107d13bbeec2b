-- The staged rows of both indicators under their normalized country and year.
-- uses: judged_indicators
SELECT
    is_price,
    upper(regexp_replace(COLUMNS('^(country_code|year)$'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS "\1",
    value,
    loaded_at
FROM judged_indicators
WHERE reason IS NULL
