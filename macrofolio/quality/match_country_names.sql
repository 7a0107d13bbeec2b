-- DuckDB counts edits in bytes, so this holds for names that are ASCII once accents are removed.
-- uses: stg_projects, dim_countries
WITH unmapped AS (
    SELECT country_code, country_name, count(*) AS row_count
    FROM stg_projects
    ANTI JOIN dim_countries USING (country_code)
    WHERE country_name IS NOT NULL
    GROUP BY ALL
)
SELECT unmapped.*, best.*
FROM unmapped
LEFT JOIN LATERAL (
    SELECT known.country_code AS suggested_code, levenshtein(
        upper(regexp_replace(strip_accents(unmapped.country_name), '^\p{Zs}+|\p{Zs}+$', '', 'g')),
        upper(regexp_replace(strip_accents(known.country_name), '^\p{Zs}+|\p{Zs}+$', '', 'g'))
    )::INTEGER AS distance
    FROM dim_countries known
    WHERE distance <= 2
    ORDER BY distance, suggested_code
    LIMIT 1
) best ON true
