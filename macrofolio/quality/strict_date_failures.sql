-- uses: judged_indicators
SELECT source, raw_date, count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM judged_indicators
WHERE reason IS NULL
    AND raw_date IS NOT NULL
    AND record_date IS NULL
    AND (is_price OR contains(raw_date, '/'))
GROUP BY ALL
