SELECT
    oper_num,
    count(*) AS n_records,
    min(_airbyte_extracted_at) AS first_loaded_at,
    max(_airbyte_extracted_at) AS last_loaded_at
FROM raw_projects
GROUP BY oper_num
HAVING count(oper_num) > 1
