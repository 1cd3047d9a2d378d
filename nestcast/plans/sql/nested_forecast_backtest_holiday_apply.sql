WITH yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(((SELECT min(year(date)) FROM hourly_counts)) - 1, ((SELECT max(year(date)) FROM hourly_counts) + 1) + 2)),
fixed AS (
    SELECT make_date(y, f.mo, f.dy) AS h FROM yrs,
        (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) f(mo, dy, since)
    WHERE y >= f.since
),
observed AS (
    SELECT h FROM fixed
    UNION SELECT h - 1 FROM fixed WHERE isodow(h) = 6
    UNION SELECT h + 1 FROM fixed WHERE isodow(h) = 7
),
nth AS (
    SELECT make_date(y, r.mo, 1) + CAST((r.wd - isodow(make_date(y, r.mo, 1)) + 7) % 7 + 7 * (r.k - 1) AS INTEGER) AS h
    FROM yrs, (VALUES (1, 1, 3, 1986), (2, 1, 3, 0), (9, 1, 1, 0), (10, 1, 2, 0), (11, 4, 4, 0)) r(mo, wd, k, since)
    WHERE y >= r.since
),
memorial AS (SELECT make_date(y, 5, 31) - CAST(isodow(make_date(y, 5, 31)) - 1 AS INTEGER) AS h FROM yrs),
hol AS (
    SELECT DISTINCT h AS holiday_date FROM (
        SELECT h FROM observed UNION SELECT h FROM nth UNION SELECT h FROM memorial)
    WHERE year(h) BETWEEN ((SELECT min(year(date)) FROM hourly_counts)) AND ((SELECT max(year(date)) FROM hourly_counts) + 1)
), hc AS (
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
train AS (SELECT *, CASE WHEN date IN (SELECT holiday_date FROM hol) THEN 8 ELSE dow END AS pdow FROM rows WHERE is_train),
prof AS (SELECT series_id, pdow AS dow, hour, quantile_cont(n_prc_pd, 0.5) AS target FROM train GROUP BY series_id, pdow, hour),
sc AS (
    SELECT r.*, p.target, fc.y AS pd_events_true, fc.yhat AS pd_events_pred, p.target / 100 * fc.yhat AS n_pred
    FROM (SELECT * REPLACE (CASE WHEN date IN (SELECT holiday_date FROM hol) THEN 8 ELSE dow END AS dow) FROM rows) r
    LEFT JOIN prof p USING (series_id, dow, hour)
    LEFT JOIN fc ON fc.series_id = r.series_id AND fc.ds = r.period_end
),
v AS (SELECT series_id, split_period, CAST(n AS DOUBLE) AS y, n_pred AS yp, n IS NOT NULL AND n_pred IS NOT NULL AS ok FROM sc WHERE is_test),
mt_a AS (
    SELECT series_id,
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
        , max(split_period) AS split_period
    FROM v GROUP BY series_id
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
SELECT series_id, split_period, num_pts,
       CASE WHEN num_pts > 0 THEN cd END AS cd, CASE WHEN num_pts > 0 THEN ev END AS ev,
       rmse, mean_ae, med_ae, mean_ape, med_ape, weighted_ape, CAST(NULL AS DOUBLE) AS mase,
       CASE WHEN num_pts > 0 THEN y_true_sum END AS y_true_sum,
       CASE WHEN num_pts > 0 THEN y_pred_sum END AS y_pred_sum,
       CASE WHEN num_pts > 0 THEN prc_err_sum END AS prc_err_sum
FROM mt
