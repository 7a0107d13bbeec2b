-- uses: released_readings
SELECT * FROM released_readings
