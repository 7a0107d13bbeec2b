SELECT * FROM raw_unemployment WHERE country IS NOT NULL
