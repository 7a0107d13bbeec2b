-- uses: landed_unemployment
SELECT * FROM raw_unemployment
UNION ALL BY NAME
SELECT * FROM landed_unemployment
