WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
),
sh AS (
    SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY series_id, period_end), 0) AS BIGINT) AS n_sum_pd
    FROM hc WHERE period_end IS NOT NULL
),
shp AS (
    SELECT *, CASE WHEN n_sum_pd <> 0 THEN 100.0 * n / n_sum_pd END AS n_prc_pd FROM sh
), fc AS (
    SELECT DISTINCT series_id, ds, y, yhat FROM period_forecasts
),
prof AS (SELECT series_id, dow, hour, quantile_cont(n_prc_pd, 0.5) AS target FROM shp GROUP BY ALL),
lo AS (SELECT series_id, max(date) AS d0, max(ts) AS t0 FROM hc GROUP BY ALL),
hi AS (SELECT series_id, max(ds) AS d1 FROM fc GROUP BY ALL),
grid AS (
    SELECT series_id, unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 HOUR)) AS ts
    FROM lo JOIN hi USING (series_id)
),
cal AS (
    SELECT series_id, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
           CAST(isodow(ts) AS INTEGER) AS dow, CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS period_end
    FROM grid
)
SELECT c.series_id, c.ts, c.date, c.period_end, c.dow, c.hour, p.target, fc.yhat AS pd_events_pred,
       p.target / 100 * fc.yhat AS n_pred
FROM cal c LEFT JOIN prof p USING (series_id, dow, hour)
LEFT JOIN fc ON fc.series_id = c.series_id AND fc.ds = c.period_end
