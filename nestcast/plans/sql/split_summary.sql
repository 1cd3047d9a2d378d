WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
), per AS (SELECT DISTINCT series_id, period_end FROM hc),
rk AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period_end DESC) AS rn FROM per),
sp AS (SELECT series_id, min(period_end) FILTER (WHERE rn <= 2) AS split_period FROM rk GROUP BY ALL),
flags AS (
    SELECT p.series_id, p.period_end, s.split_period,
           p.period_end <= s.split_period AS is_train, p.period_end >= s.split_period AS is_test
    FROM per p JOIN sp s USING (series_id)
),
n AS (SELECT series_id, count(*) AS n_rows FROM hc GROUP BY ALL)
SELECT series_id, n_rows, max(split_period) AS split_period, count(*) AS n_periods,
       count(*) FILTER (WHERE is_train) AS n_train_periods, 1 AS n_test_requested
FROM flags JOIN n USING (series_id) GROUP BY series_id, n_rows
