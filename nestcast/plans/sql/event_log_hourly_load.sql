WITH hours AS (
    SELECT event_type, date_trunc('hour', ts) AS ts, count(DISTINCT event_id) AS n
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
),
parts AS (
    SELECT *, CAST(ts AS DATE) AS date, CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS period_end,
           isodow(ts) AS dow, hour(ts) AS hour
    FROM hours
)
SELECT *, sum(n) OVER (PARTITION BY event_type, period_end) AS n_sum_pd,
       100.0 * n / sum(n) OVER (PARTITION BY event_type, period_end) AS n_prc_pd
FROM parts
