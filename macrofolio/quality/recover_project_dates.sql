WITH texts AS (
    SELECT
        oper_num,
        _airbyte_extracted_at AS loaded_at,
        column_name,
        raw_text,
        regexp_replace(raw_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM raw_projects
    UNPIVOT (raw_text FOR column_name IN (apprvl_dt, sign_dt))
)
SELECT
    * EXCLUDE bare,
    try_strptime(split_part(bare, ' ', 1), ['%m/%d/%Y', '%d.%m.%Y'])::DATE AS recovered_date
FROM texts
WHERE year(recovered_date) > 0 AND regexp_full_match(
    bare, '\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}( \d\d?:\d\d?(:\d\d?(\.\d+)?)?( [AaPp][Mm])?)?'
)
