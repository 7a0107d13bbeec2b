-- uses: dim_countries, fact_financial_indicators, mart_annual_inflation
-- uses: mart_country_financial_risk
WITH described AS (
    SELECT 'dim_countries' AS table_name, * FROM (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(), known: count(COLUMNS(*))} AS "\0"
        FROM dim_countries
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_financial_indicators', * FROM (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(), known: count(COLUMNS(*))} AS "\0"
        FROM fact_financial_indicators
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_annual_inflation', * FROM (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(), known: count(COLUMNS(*))} AS "\0"
        FROM mart_annual_inflation
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mart_country_financial_risk', * FROM (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(), known: count(COLUMNS(*))} AS "\0"
        FROM mart_country_financial_risk
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    CASE facts.kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(facts.kind)
    END AS data_type,
    facts.total AS row_count,
    facts.total - facts.known AS null_count
FROM described
