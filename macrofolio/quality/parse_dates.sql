WITH texts(source, column_name, raw_text, row_count) AS (
    SELECT 'raw_projects', 'apprvl_dt', apprvl_dt, count(*) FROM raw_projects GROUP BY apprvl_dt
    UNION ALL
    SELECT 'raw_projects', 'sign_dt', sign_dt, count(*) FROM raw_projects GROUP BY sign_dt
    UNION ALL
    SELECT 'raw_cpi', 'date', date, count(*) FROM raw_cpi GROUP BY date
    UNION ALL
    SELECT 'raw_unemployment', 'date', date, count(*) FROM raw_unemployment GROUP BY date
),
stripped AS (
    SELECT
        *,
        column_name = 'date' AND contains(raw_text, '/') AS month_first,
        regexp_replace(
            if(month_first AND source = 'raw_unemployment', raw_text[:19], raw_text),
            '^[[:space:]]+|[[:space:]]+$', '', 'g'
        ) AS bare
    FROM texts
    WHERE raw_text IS NOT NULL
),
pieces AS (
    SELECT *, regexp_extract(
        bare,
        '^(\d{4}(?:-\d\d?-|/\d\d?/)\d\d?)'
            || '(?:[ T](\d\d?:\d\d?)(?::(\d\d?)(?:\.(\d+))?)?(?:Z|[+-]\d\d?(?::?\d\d?)?)?)?$',
        ['day', 'clock', 'second', 'fraction']
    ) AS iso
    FROM stripped
),
moments AS (
    SELECT *, CASE
        WHEN NOT month_first THEN try_strptime(
            concat_ws(
                ' ',
                translate(iso.day, '/', '-'),
                if(iso.clock = '', '0:0', iso.clock),
                lpad(iso.second, 2, '0'),
                rpad(iso.fraction, 6, '0')
            ),
            '%Y-%m-%d %H:%M %S %f'
        )
        WHEN NOT regexp_full_match(bare, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?( \w\w)?') THEN NULL
        WHEN source = 'raw_cpi' THEN try_strptime(bare, '%m/%d/%Y %I:%M:%S %p')
        ELSE try_strptime(bare, '%m/%d/%Y %H:%M:%S')
    END AS moment
    FROM pieces
)
SELECT source, column_name, raw_text, if(year(moment) > 0, moment, NULL) AS parsed, row_count
FROM moments
