-- uses: country_year_panel
SELECT
    country_code,
    this.year,
    count(span.inflation_pct) AS inflation_years,
    avg(span.inflation_pct) AS inflation_mean,
    stddev_samp(span.inflation_pct) AS inflation_volatility,
    count(span.unemployment_rate) AS unemployment_years,
    avg(span.unemployment_rate) AS unemployment_mean,
    stddev_samp(span.unemployment_rate) AS unemployment_volatility
FROM country_year_panel this
JOIN country_year_panel span USING (country_code)
WHERE span.year BETWEEN this.year - 4 AND this.year
GROUP BY ALL
