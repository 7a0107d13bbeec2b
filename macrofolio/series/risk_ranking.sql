-- uses: country_year_panel
WITH ranked AS (
    SELECT
        country_code,
        year,
        risk_index,
        rank() OVER (PARTITION BY year ORDER BY risk_index DESC) AS risk_rank,
        if(is_member, rank() OVER (PARTITION BY year, is_member ORDER BY risk_index DESC), NULL)
            AS member_rank,
        count(*) OVER (PARTITION BY year) AS economies
    FROM country_year_panel
    WHERE risk_index IS NOT NULL
)
SELECT this.*, earlier.risk_rank - this.risk_rank AS rank_change
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country_code = this.country_code AND earlier.year = this.year - 1
