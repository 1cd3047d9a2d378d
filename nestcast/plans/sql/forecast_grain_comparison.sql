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
daily AS (SELECT DISTINCT series_id, ds, yhat FROM daily_forecasts),
days AS (SELECT *, 100.0 * n / nullif(sum(n) OVER (PARTITION BY series_id, date), 0) AS day_share FROM rows),
profile AS (
    SELECT series_id, dow, hour, quantile_cont(n_prc_pd, 0.5) AS week_target, quantile_cont(day_share, 0.5) AS day_target
    FROM days WHERE is_train GROUP BY ALL
),
predicted AS (
    SELECT d.series_id, d.n, week_target / 100 * fc.yhat AS week, day_target / 100 * daily.yhat AS day
    FROM days d LEFT JOIN profile USING (series_id, dow, hour)
    LEFT JOIN fc ON fc.series_id = d.series_id AND fc.ds = d.period_end
    LEFT JOIN daily ON daily.series_id = d.series_id AND daily.ds = d.date
    WHERE is_test
),
pairs AS (
    SELECT series_id, grain, n, CASE grain WHEN 'week' THEN week ELSE day END AS p, n IS NOT NULL AND week IS NOT NULL AND day IS NOT NULL AS ok
    FROM predicted, (VALUES ('week'), ('day')) g(grain)
),
sums AS (
    SELECT series_id, grain, count(*) FILTER (WHERE ok) AS num_pts,
        avg((n - p) * (n - p)) FILTER (WHERE ok) AS mse, avg(abs(n - p)) FILTER (WHERE ok) AS mae,
        sum(abs(n - p)) FILTER (WHERE ok AND n <> 0) AS sae, sum(n) FILTER (WHERE ok) AS sy,
        ceil(round(sum(n) FILTER (WHERE ok), 6)) AS yt, ceil(round(sum(p) FILTER (WHERE ok), 6)) AS yp
    FROM pairs GROUP BY series_id, grain
),
scores AS (
    SELECT series_id, grain, num_pts, round_even(CAST(sqrt(mse) AS DOUBLE) * 10000, 0) / 10000 AS rmse, round_even(CAST(mae AS DOUBLE) * 10000, 0) / 10000 AS mean_ae,
        round_even(CAST(sae / nullif(sy, 0) AS DOUBLE) * 10000, 0) / 10000 AS weighted_ape, round_even(CAST(100.0 * (yp - yt) / nullif(yt, 0) AS DOUBLE) * 100, 0) / 100 AS prc_err_sum
    FROM sums
)
SELECT *, num_pts > 0 AND row_number() OVER (PARTITION BY series_id ORDER BY rmse NULLS LAST, grain DESC) = 1 AS is_best FROM scores
