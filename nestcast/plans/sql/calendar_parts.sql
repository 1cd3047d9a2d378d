SELECT DISTINCT ON (reading_id) reading_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) AS INTEGER) AS dow
FROM raw_readings
