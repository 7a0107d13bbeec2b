SELECT md5(code) AS country_key, code AS country_code, country_name
FROM (
    SELECT DISTINCT *, upper(regexp_replace(iso3_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS code
    FROM country_mapping
)
