-- uses: judged_indicators
WITH months AS (
    SELECT country_code, try_strptime(raw_period, '%Y-%m') AS first_day, value
    FROM judged_indicators
    WHERE is_price
        AND ifnull(reason, 'year') = 'year'
        AND isfinite(value) AND value > 0
        AND regexp_full_match(raw_period, '\d{4}-(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (
        PARTITION BY country_code, raw_period ORDER BY loaded_at DESC, value DESC
    ) = 1
)
SELECT
    this.country_code,
    year(this.first_day)::INTEGER AS year,
    month(this.first_day)::INTEGER AS month,
    this.value AS cpi_value,
    (this.value - month_ago.value) / month_ago.value * 100 AS monthly_pct,
    (this.value - year_ago.value) / year_ago.value * 100 AS yearly_pct
FROM months this
LEFT JOIN months month_ago
    ON month_ago.country_code = this.country_code
    AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months year_ago
    ON year_ago.country_code = this.country_code
    AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR
