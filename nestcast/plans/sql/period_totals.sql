WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
)
SELECT series_id, period_end, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_sum_pd, count(*) AS n_hours
FROM hc WHERE period_end IS NOT NULL GROUP BY ALL
