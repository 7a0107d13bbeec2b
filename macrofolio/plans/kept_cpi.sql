SELECT * FROM raw_cpi WHERE country_name IS NOT NULL
