WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
),
sh AS (
    SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY series_id, period_end), 0) AS BIGINT) AS n_sum_pd
    FROM hc WHERE period_end IS NOT NULL
),
shp AS (
    SELECT *, CASE WHEN n_sum_pd <> 0 THEN 100.0 * n / n_sum_pd END AS n_prc_pd FROM sh
)
SELECT series_id, ts, date, period_end, dow, hour, n, n_sum_pd, n_prc_pd FROM shp
