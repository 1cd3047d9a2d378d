SELECT DISTINCT ON (reading_id) reading_id, series_id, ts,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, quality, ingested_at, note
FROM raw_readings
