-- uses: judged_indicators
WITH readings AS (
    SELECT
        country_code,
        try_cast(raw_period[:4] AS INTEGER) AS year,
        length(raw_period) AS width,
        value
    FROM judged_indicators
    WHERE NOT is_price
        AND ifnull(reason, 'year') = 'year'
        AND value BETWEEN 0 AND 100
        AND regexp_full_match(raw_period, '\d{4}(Q[1-4]|-0[1-9]|-1[0-2])?')
    QUALIFY row_number() OVER (
        PARTITION BY country_code, raw_period ORDER BY loaded_at DESC, value DESC
    ) = 1
)
SELECT
    country_code,
    year,
    CASE width WHEN 4 THEN 'annual' WHEN 6 THEN 'quarterly' ELSE 'monthly' END AS frequency,
    count(*) AS periods,
    avg(value) AS unemployment_rate,
    count(*) = CASE width WHEN 4 THEN 1 WHEN 6 THEN 4 ELSE 12 END AS complete
FROM readings
GROUP BY country_code, year, width
QUALIFY width = min(width) OVER (PARTITION BY country_code, year)
