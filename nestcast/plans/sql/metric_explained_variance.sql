WITH pl AS (
    SELECT pair_id, series_id, model, ts, role,
           CASE WHEN isnan(y_true) THEN NULL ELSE y_true END AS y,
           CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS yp
    FROM prediction_log
),
v AS (SELECT *, role = 'test' AND y IS NOT NULL AND yp IS NOT NULL AS ok FROM pl),
mt_a AS (
    SELECT series_id, model,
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
        
    FROM v GROUP BY series_id, model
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
)
SELECT series_id, model, ev FROM mt
