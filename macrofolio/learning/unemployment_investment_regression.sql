-- uses: country_year_panel, yearly_investment
WITH usable AS (
    SELECT
        country_code,
        this.unemployment_rate AS y,
        earlier.unemployment_rate AS x,
        ln(investment) AS z
    FROM country_year_panel earlier
    JOIN yearly_investment USING (country_code, year)
    JOIN country_year_panel this USING (country_code)
    WHERE this.is_member AND this.year = earlier.year + 1 AND investment > 0 AND x + y IS NOT NULL
),
moments AS (
    SELECT
        country_code, count(*) AS years, avg(y) AS my, avg(x) AS mx, avg(z) AS mz,
        var_pop(y) AS yy, var_pop(x) AS xx, var_pop(z) AS zz,
        covar_pop(x, y) AS xy, covar_pop(z, y) AS zy, covar_pop(x, z) AS xz
    FROM usable
    GROUP BY country_code
    HAVING years >= 5
),
solved AS (
    SELECT
        *,
        if(xx * zz - xz * xz > 1e-12 * xx * zz, xx * zz - xz * xz, NULL) AS determinant,
        (xy * zz - zy * xz) / determinant AS on_x,
        (zy * xx - xy * xz) / determinant AS on_z
    FROM moments
)
SELECT
    country_code,
    years,
    my - on_x * mx - on_z * mz AS intercept,
    on_x AS persistence,
    on_z AS investment_effect,
    sqrt(abs(yy - on_x * xy - on_z * zy) / (years - 3) * xx / determinant) AS effect_std_error
FROM solved
