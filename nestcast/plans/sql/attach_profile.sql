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
), per AS (SELECT DISTINCT series_id, period_end FROM hc),
rk AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period_end DESC) AS rn FROM per),
sp AS (SELECT series_id, min(period_end) FILTER (WHERE rn <= 2) AS split_period FROM rk GROUP BY ALL),
flags AS (
    SELECT p.series_id, p.period_end, s.split_period,
           p.period_end <= s.split_period AS is_train, p.period_end >= s.split_period AS is_test
    FROM per p JOIN sp s USING (series_id)
),
rows AS (SELECT shp.*, f.split_period, f.is_train, f.is_test FROM shp JOIN flags f USING (series_id, period_end)),
prof AS (SELECT series_id, dow, hour, quantile_cont(n_prc_pd, 0.5) AS target FROM rows WHERE is_train GROUP BY ALL)
SELECT r.series_id, r.ts, r.period_end, r.dow, r.hour, r.n, r.n_prc_pd, r.is_train, p.target
FROM rows r LEFT JOIN prof p USING (series_id, dow, hour)
