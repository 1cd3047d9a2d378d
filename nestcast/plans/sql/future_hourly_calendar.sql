WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
), fc AS (
    SELECT DISTINCT series_id, ds, y, yhat FROM period_forecasts
),
lo AS (SELECT series_id, max(date) AS d0 FROM hc GROUP BY ALL),
hi AS (SELECT series_id, max(ds) AS d1 FROM fc GROUP BY ALL),
grid AS (SELECT series_id, unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 HOUR)) AS ts
         FROM lo JOIN hi USING (series_id))
SELECT series_id, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) AS INTEGER) AS dow,
       CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS period_end
FROM grid
