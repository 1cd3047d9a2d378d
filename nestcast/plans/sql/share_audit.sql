WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
),
sh AS (
    SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY series_id, period_end), 0) AS BIGINT) AS n_sum_pd
    FROM hc WHERE period_end IS NOT NULL
),
shp AS (
    SELECT *, CASE WHEN n_sum_pd <> 0 THEN 100.0 * n / n_sum_pd END AS n_prc_pd FROM sh
),
pp AS (SELECT series_id, period_end, round_even(coalesce(sum(n_prc_pd), 0), 0) AS s FROM shp GROUP BY ALL)
SELECT series_id, CAST(min(s) AS DOUBLE) AS min_sum, CAST(max(s) AS DOUBLE) AS max_sum,
       min(s) = 100 AND max(s) = 100 AS ok
FROM pp GROUP BY ALL
