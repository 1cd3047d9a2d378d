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
targets AS (
    SELECT a.series_id, a.ts, quantile_cont(b.n_prc_pd, 0.5) AS target
    FROM shp a JOIN shp b ON a.series_id = b.series_id AND a.dow = b.dow AND a.hour = b.hour AND b.period_end < a.period_end
    GROUP BY ALL
),
pairs AS (
    SELECT s.series_id, s.period_end, s.n, t.target / 100 * fc.yhat AS p, s.n IS NOT NULL AND t.target / 100 * fc.yhat IS NOT NULL AS ok
    FROM shp s LEFT JOIN targets t USING (series_id, ts) LEFT JOIN fc ON fc.series_id = s.series_id AND fc.ds = s.period_end
),
sums AS (
    SELECT series_id, period_end, count(*) FILTER (WHERE ok) AS num_pts,
        avg((n - p) * (n - p)) FILTER (WHERE ok) AS mse, avg(abs(n - p)) FILTER (WHERE ok) AS mae,
        sum(abs(n - p)) FILTER (WHERE ok AND n <> 0) AS sae, sum(n) FILTER (WHERE ok) AS sy,
        ceil(round(sum(n) FILTER (WHERE ok), 6)) AS yt, ceil(round(sum(p) FILTER (WHERE ok), 6)) AS yp
    FROM pairs GROUP BY series_id, period_end
),
scores AS (
    SELECT series_id, period_end, num_pts, round_even(CAST(sqrt(mse) AS DOUBLE) * 10000, 0) / 10000 AS rmse, round_even(CAST(mae AS DOUBLE) * 10000, 0) / 10000 AS mean_ae,
        round_even(CAST(sae / nullif(sy, 0) AS DOUBLE) * 10000, 0) / 10000 AS weighted_ape, round_even(CAST(100.0 * (yp - yt) / nullif(yt, 0) AS DOUBLE) * 100, 0) / 100 AS prc_err_sum
    FROM sums
)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period_end) - 1 AS train_pds FROM scores
