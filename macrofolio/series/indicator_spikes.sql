-- uses: latest_indicators
WITH flanked AS (
    SELECT
        indicator,
        country_code,
        this.year,
        this.value,
        arg_max(other.value, other.year) FILTER (other.value > 0 AND other.year < this.year)
            AS previous_value,
        arg_min(other.value, other.year) FILTER (other.value > 0 AND other.year > this.year)
            AS next_value
    FROM latest_indicators this
    JOIN latest_indicators other USING (indicator, country_code)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN value <= 0 THEN 'non_positive'
    WHEN previous_value IS NULL OR next_value IS NULL THEN NULL
    WHEN value > 5 * greatest(previous_value, next_value) THEN 'spike'
    WHEN 5 * value < least(previous_value, next_value) THEN 'dip'
END AS flag
FROM flanked
WHERE flag IS NOT NULL
