SELECT * EXCLUDE (tested)
FROM (
    SELECT
        unnest([oper_num, cntry_cd]), 'raw_projects', unnest(['oper_num', 'cntry_cd']),
        oper_num, cntry_cd, cntry_nm, apprvl_dt, totl_cost_orig, _airbyte_extracted_at
    FROM raw_projects
    UNION ALL
    SELECT
        country_name, 'raw_cpi', 'country_name',
        NULL, iso, country_name, period, value, _airbyte_extracted_at
    FROM raw_cpi
    UNION ALL
    SELECT
        country, 'raw_unemployment', 'country',
        NULL, isoalpha3, country, period, value, _airbyte_extracted_at
    FROM raw_unemployment
) tests(tested, source, column_name, raw_id, raw_code, raw_name, raw_period, raw_value, loaded_at)
WHERE tested IS NULL
