-- uses: stg_projects, stg_cpi, stg_unemployment, dim_countries, fact_financial_indicators
-- uses: mart_annual_inflation, mart_country_financial_risk
SELECT *
FROM (
    SELECT 'stg_country_mapping', 'staging', 'view', count(*), count(DISTINCT iso3_code)
    FROM (SELECT DISTINCT * FROM country_mapping)
    UNION ALL
    SELECT 'stg_projects', 'staging', 'view', count(*), count(DISTINCT country_code)
    FROM stg_projects
    UNION ALL
    SELECT 'stg_cpi', 'staging', 'table', count(*), count(DISTINCT country_code)
    FROM stg_cpi
    UNION ALL
    SELECT 'stg_unemployment', 'staging', 'table', count(*), count(DISTINCT country_code)
    FROM stg_unemployment
    UNION ALL
    SELECT 'dim_countries', 'marts', 'table', count(*), count(DISTINCT country_code)
    FROM dim_countries
    UNION ALL
    SELECT 'fact_financial_indicators', 'marts', 'table', count(*), count(DISTINCT country_code)
    FROM fact_financial_indicators
    UNION ALL
    SELECT 'mart_annual_inflation', 'marts', 'table', count(*), count(DISTINCT country_code)
    FROM mart_annual_inflation
    UNION ALL
    SELECT 'mart_country_financial_risk', 'marts', 'table', count(*), count(DISTINCT country_code)
    FROM mart_country_financial_risk
) models(model, layer, materialization, row_count, country_count)
