WITH rd AS (
    SELECT DISTINCT ON (reading_id) reading_id, series_id, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM raw_readings
)
SELECT series_id, date_trunc('hour', ts) AS ts, avg(v) AS value_mean, count(*) AS n_readings FROM rd GROUP BY ALL
