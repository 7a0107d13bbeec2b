SELECT *, failures = 0 AS passed
FROM (
    SELECT 'raw_projects', 'oper_num', 'unique', count(*), (
        SELECT count(oper_num)
        FROM (SELECT oper_num FROM raw_projects GROUP BY oper_num HAVING count(*) > 1)
    )
    FROM raw_projects
    UNION ALL
    SELECT 'raw_projects', 'oper_num', 'not_null', count(*), count(*) - count(oper_num)
    FROM raw_projects
    UNION ALL
    SELECT 'raw_projects', 'cntry_cd', 'not_null', count(*), count(*) - count(cntry_cd)
    FROM raw_projects
    UNION ALL
    SELECT 'raw_unemployment', 'country', 'not_null', count(*), count(*) - count(country)
    FROM raw_unemployment
    UNION ALL
    SELECT 'raw_cpi', 'country_name', 'not_null', count(*), count(*) - count(country_name)
    FROM raw_cpi
) tests(source, column_name, test, rows_checked, failures)
