-- Every text value of the three raw tables, nulls included.
SELECT 'raw_projects' AS source, column_name, raw_text
FROM raw_projects
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE _airbyte_extracted_at)))
UNION ALL
SELECT 'raw_cpi', column_name, raw_text
FROM raw_cpi
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE _airbyte_extracted_at)))
UNION ALL
SELECT 'raw_unemployment', column_name, raw_text
FROM raw_unemployment
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE _airbyte_extracted_at)))
