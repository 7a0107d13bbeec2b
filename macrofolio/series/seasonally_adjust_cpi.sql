-- uses: monthly_inflation
WITH spans AS (
    SELECT
        this.* EXCLUDE (monthly_pct, yearly_pct),
        other.cpi_value AS nearby,
        abs(12 * (this.year - other.year) + this.month - other.month) AS apart
    FROM monthly_inflation this
    JOIN monthly_inflation other USING (country_code)
    WHERE apart <= 6
),
trends AS (
    SELECT
        country_code, year, month, cpi_value,
        if(count(*) = 13, sum(nearby / if(apart = 6, 24, 12)), NULL) AS trend
    FROM spans
    GROUP BY ALL
),
factors AS (
    SELECT
        country_code,
        month,
        if(count(raw) OVER code = 12, raw / avg(raw) OVER code, NULL) AS factor
    FROM (SELECT country_code, month, avg(cpi_value / trend) AS raw FROM trends GROUP BY ALL)
    WINDOW code AS (PARTITION BY country_code)
)
SELECT trends.*, factor AS seasonal_factor, cpi_value / factor AS adjusted_cpi
FROM trends
JOIN factors USING (country_code, month)
