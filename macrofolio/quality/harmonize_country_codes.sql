WITH spellings(source, raw_code, row_count) AS (
    SELECT 'raw_projects', cntry_cd, count(*) FROM raw_projects GROUP BY cntry_cd
    UNION ALL
    SELECT 'raw_cpi', iso, count(*) FROM raw_cpi GROUP BY iso
    UNION ALL
    SELECT 'raw_unemployment', isoalpha3, count(*) FROM raw_unemployment GROUP BY isoalpha3
),
codes AS (
    SELECT *, upper(regexp_replace(raw_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS code
    FROM spellings
    WHERE raw_code IS NOT NULL
),
known AS (
    SELECT *, upper(regexp_replace(written, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS code
    FROM (
        SELECT
            *,
            unnest(['bid_code', 'iso3_code']) AS kind,
            unnest([bid_code, iso3_code]) AS written
        FROM country_mapping
    )
)
SELECT
    source,
    raw_code,
    ifnull(iso3_code, codes.code) AS country_code,
    country_name,
    ifnull(kind, 'none') AS matched_on,
    row_count
FROM codes
LEFT JOIN known ON codes.code = known.code AND (kind = 'bid_code' OR source <> 'raw_projects')
QUALIFY row_number() OVER (PARTITION BY source, raw_code ORDER BY kind, bid_code) = 1
