-- uses: landed_cpi
SELECT * FROM raw_cpi
UNION ALL BY NAME
SELECT * FROM landed_cpi
