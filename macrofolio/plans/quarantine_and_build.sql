-- uses: kept_projects as raw_projects, kept_cpi as raw_cpi, kept_unemployment as raw_unemployment
-- uses: mart_country_financial_risk
SELECT * FROM mart_country_financial_risk
