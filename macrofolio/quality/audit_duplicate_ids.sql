SELECT oper_num, count(*) AS n_records, count(DISTINCT unstamped) AS n_versions
FROM (SELECT * EXCLUDE (_airbyte_extracted_at) FROM raw_projects) unstamped
WHERE oper_num IS NOT NULL
GROUP BY oper_num
HAVING n_records > 1
