-- The newest value per indicator, country and year among the exported lines.
-- uses: landed_cpi as raw_cpi, landed_unemployment as raw_unemployment, latest_indicators
SELECT * EXCLUDE (observations) FROM latest_indicators
