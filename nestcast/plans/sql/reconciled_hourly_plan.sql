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
    SELECT DISTINCT series_id, ds, yhat, yhat_lower, yhat_upper FROM period_forecasts
),
profile AS (SELECT series_id, dow, hour, quantile_cont(n_prc_pd, 0.5) AS target FROM shp GROUP BY ALL),
last AS (SELECT series_id, max(date) AS day FROM hc GROUP BY ALL),
hours AS (
    SELECT fc.*, CAST(ds AS TIMESTAMP) - INTERVAL 6 DAY + to_hours(i) AS ts
    FROM fc JOIN last USING (series_id), generate_series(0, 167) g(i) WHERE ds > day
),
weights AS (
    SELECT h.*, coalesce(target, 0) / nullif(sum(coalesce(target, 0)) OVER (PARTITION BY h.series_id, ds), 0) AS weight_share
    FROM hours h LEFT JOIN profile p ON p.series_id = h.series_id AND p.dow = isodow(h.ts) AND p.hour = hour(h.ts)
)
SELECT series_id, ds AS period_end, ts, weight_share, weight_share * yhat AS n_pred,
       weight_share * yhat_lower AS n_lower, weight_share * yhat_upper AS n_upper
FROM weights
