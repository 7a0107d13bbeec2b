-- One row per economy, year and known measure.
-- uses: country_year_panel
SELECT country_code, year, is_member, measure, value
FROM country_year_panel
UNPIVOT (value FOR measure IN (unemployment_rate, inflation_pct, risk_index))
