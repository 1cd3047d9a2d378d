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
prof AS (SELECT series_id, dow, hour, quantile_cont(n_prc_pd, 0.5) AS target FROM shp GROUP BY ALL)
SELECT r.series_id, r.ts, r.period_end, r.dow, r.hour, r.n, p.target,
       fc.y AS pd_events_true, fc.yhat AS pd_events_pred, p.target / 100 * fc.yhat AS n_pred
FROM shp r LEFT JOIN prof p USING (series_id, dow, hour)
LEFT JOIN fc ON fc.series_id = r.series_id AND fc.ds = r.period_end
