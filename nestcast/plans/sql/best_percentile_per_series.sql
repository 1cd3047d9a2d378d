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
profq AS (SELECT series_id, dow, hour, quantile_cont(n_prc_pd, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM rows WHERE is_train GROUP BY ALL),
prof AS (SELECT series_id, dow, hour, CAST(i * 10 AS INTEGER) AS percentile, q[i] AS target FROM profq, range(1, 10) t(i)),
pc AS (SELECT CAST(i * 10 AS INTEGER) AS percentile FROM range(1, 10) t(i)),
sc AS (
    SELECT r.series_id, r.n, pc.percentile, p.target / 100 * fc.yhat AS n_pred
    FROM rows r CROSS JOIN pc
    LEFT JOIN prof p ON p.series_id = r.series_id AND p.dow = r.dow AND p.hour = r.hour AND p.percentile = pc.percentile
    LEFT JOIN fc ON fc.series_id = r.series_id AND fc.ds = r.period_end
    WHERE r.is_test
),
v AS (SELECT series_id, percentile, CAST(n AS DOUBLE) AS y, n_pred AS yp, n IS NOT NULL AND n_pred IS NOT NULL AS ok FROM sc),
mt_a AS (
    SELECT series_id, percentile,
        count(*) FILTER (WHERE ok) AS num_pts,
        sum((y - yp) * (y - yp)) FILTER (WHERE ok) AS sse,
        var_pop(y) FILTER (WHERE ok) AS vy,
        var_pop(y - yp) FILTER (WHERE ok) AS ve,
        avg((y - yp) * (y - yp)) FILTER (WHERE ok) AS mse,
        avg(abs(y - yp)) FILTER (WHERE ok) AS mae,
        quantile_cont(abs(y - yp), 0.5) FILTER (WHERE ok) AS medae,
        avg(100 * abs(y - yp) / y) FILTER (WHERE ok AND y <> 0) AS mape,
        quantile_cont(100 * abs(y - yp) / y, 0.5) FILTER (WHERE ok AND y <> 0) AS medape,
        sum(abs(y - yp)) FILTER (WHERE ok AND y <> 0) AS sae_nz,
        sum(y) FILTER (WHERE ok) AS sy,
        count(*) FILTER (WHERE ok AND y = 0) AS n_zero_true,
        CAST(ceil(round(coalesce(sum(y) FILTER (WHERE ok), 0), 6)) AS BIGINT) AS y_true_sum,
        CAST(ceil(round(coalesce(sum(yp) FILTER (WHERE ok), 0), 6)) AS BIGINT) AS y_pred_sum
        
    FROM v GROUP BY series_id, percentile
),
mt AS (
    SELECT *,
        (round_even(CAST(CASE WHEN num_pts < 2 THEN NULL WHEN vy = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / (num_pts * vy) END AS DOUBLE) * 10000, 0) / 10000) AS cd,
        (round_even(CAST(CASE WHEN num_pts < 1 THEN NULL WHEN vy = 0 THEN CASE WHEN ve = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - ve / vy END AS DOUBLE) * 10000, 0) / 10000) AS ev,
        (round_even(CAST(sqrt(mse) AS DOUBLE) * 10000, 0) / 10000) AS rmse,
        (round_even(CAST(mae AS DOUBLE) * 10000, 0) / 10000) AS mean_ae,
        (round_even(CAST(medae AS DOUBLE) * 10000, 0) / 10000) AS med_ae,
        (round_even(CAST(mape AS DOUBLE) * 10000, 0) / 10000) AS mean_ape,
        (round_even(CAST(medape AS DOUBLE) * 10000, 0) / 10000) AS med_ape,
        (round_even(CAST(sae_nz / nullif(sy, 0) AS DOUBLE) * 10000, 0) / 10000) AS weighted_ape,
        (round_even(CAST(100.0 * (y_pred_sum - y_true_sum) / nullif(y_true_sum, 0) AS DOUBLE) * 100, 0) / 100) AS prc_err_sum
    FROM mt_a
),
sw AS (
    SELECT series_id, percentile,
           CASE WHEN num_pts > 0 THEN cd END AS CD, mean_ae AS MeanAE, mean_ape AS MeanAPE,
           weighted_ape AS WAPE, rmse AS RMSE, CASE WHEN num_pts > 0 THEN prc_err_sum END AS test_prc_err
    FROM mt
),
cs AS (
    SELECT *, CASE WHEN MeanAE IS NULL OR MeanAPE IS NULL OR RMSE IS NULL
                     OR MeanAE < 0 OR MeanAPE < 0 OR RMSE < 0 THEN NULL
                   WHEN MeanAE = 0 OR MeanAPE = 0 OR RMSE = 0 THEN 0.0
                   ELSE 3.0 / (1.0 / MeanAE + 1.0 / MeanAPE + 1.0 / RMSE) END AS geomean_err
    FROM sw
)
SELECT series_id, arg_min(percentile, (geomean_err, percentile)) AS percentile,
       min(geomean_err) AS geomean_err, arg_min(RMSE, (geomean_err, percentile)) AS RMSE,
       arg_min(MeanAE, (geomean_err, percentile)) AS MeanAE
FROM cs WHERE geomean_err IS NOT NULL GROUP BY series_id
