-- uses: extended_projects as raw_projects, extended_cpi as raw_cpi
-- uses: extended_unemployment as raw_unemployment, mart_country_financial_risk
SELECT * FROM mart_country_financial_risk
