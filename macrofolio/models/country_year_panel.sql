-- uses: dim_countries, latest_indicators
WITH levels AS (
    SELECT
        country_code,
        year,
        max(value) FILTER (indicator = 'cpi' AND value > 0) AS cpi_value,
        max(value) FILTER (indicator = 'unemployment' AND value BETWEEN 0 AND 100) AS rate
    FROM latest_indicators
    GROUP BY ALL
)
SELECT
    this.country_code,
    this.year,
    this.country_code IN (SELECT country_code FROM dim_countries) AS is_member,
    this.cpi_value,
    this.rate AS unemployment_rate,
    (this.cpi_value - earlier.cpi_value) / earlier.cpi_value * 100 AS inflation_pct,
    this.rate * 0.4 + inflation_pct * 0.6 AS risk_index
FROM levels this
LEFT JOIN levels earlier
    ON earlier.country_code = this.country_code AND earlier.year = this.year - 1
