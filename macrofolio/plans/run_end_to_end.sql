-- uses: landed_projects as raw_projects, landed_cpi as raw_cpi
-- uses: landed_unemployment as raw_unemployment, audit_sources, mart_country_financial_risk
SELECT * FROM mart_country_financial_risk WHERE (SELECT bool_and(passed) FROM audit_sources)
