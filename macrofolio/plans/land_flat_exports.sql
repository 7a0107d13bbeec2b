-- For exports whose rows all have a load stamp.
SELECT *
FROM (
    SELECT 'raw_projects', count(*), min(_airbyte_extracted_at), max(_airbyte_extracted_at)
    FROM raw_projects
    UNION ALL
    SELECT 'raw_cpi', count(*), min(_airbyte_extracted_at), max(_airbyte_extracted_at)
    FROM raw_cpi
    UNION ALL
    SELECT 'raw_unemployment', count(*), min(_airbyte_extracted_at), max(_airbyte_extracted_at)
    FROM raw_unemployment
) landed(source, row_count, first_loaded_at, last_loaded_at)
