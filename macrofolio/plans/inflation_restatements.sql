-- uses: upsert_indicators
WITH prices AS (
    SELECT
        country_code,
        year,
        if(previous_value > 0, previous_value, NULL) AS was,
        if(value > 0, value, NULL) AS now
    FROM upsert_indicators
    WHERE indicator = 'cpi'
)
SELECT
    this.country_code,
    this.year,
    (this.was - earlier.was) / earlier.was * 100 AS old_pct,
    (this.now - earlier.now) / earlier.now * 100 AS new_pct,
    CASE WHEN old_pct IS NULL THEN 'added' WHEN new_pct IS NULL THEN 'removed' ELSE 'restated' END
        AS change
FROM prices this
JOIN prices earlier ON earlier.country_code = this.country_code AND earlier.year = this.year - 1
WHERE old_pct IS DISTINCT FROM new_pct AND ifnull(abs(old_pct - new_pct) > 1e-9, true)
