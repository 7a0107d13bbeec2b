-- uses: fact_financial_indicators
SELECT * FROM fact_financial_indicators
