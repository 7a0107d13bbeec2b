-- uses: yearly_investment, panel_measures
SELECT
    country_code,
    measure,
    later.year - invested.year AS lag_years,
    count(*) AS pairs,
    CASE
        WHEN count(*) >= 3 AND count(DISTINCT investment) > 1 AND count(DISTINCT value) > 1
        THEN corr(investment, value)
    END AS correlation
FROM yearly_investment invested
JOIN panel_measures later USING (country_code)
WHERE is_member AND lag_years BETWEEN 0 AND 3
GROUP BY ALL
