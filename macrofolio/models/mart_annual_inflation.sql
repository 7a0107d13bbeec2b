-- uses: stg_cpi
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY country_code, year, record_date NULLS LAST, loaded_at, cpi_value, country_name
    ) AS place
    FROM stg_cpi
)
SELECT
    this.country_name,
    this.country_code,
    this.year,
    this.cpi_value AS cpi_actual,
    earlier.cpi_value AS cpi_anterior,
    if(cpi_anterior > 0, round((cpi_actual - cpi_anterior) / cpi_anterior * 100 * 100) / 100, NULL)
        AS inflacion_anual_pct
FROM numbered this
LEFT JOIN numbered earlier
    ON earlier.country_code = this.country_code AND earlier.place = this.place - 1
WHERE regexp_full_match(this.year, '\d{4}') AND this.year >= '2016'
