WITH hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
),
span AS (SELECT series_id, min(ts) AS t0, max(ts) AS t1 FROM hc GROUP BY ALL),
grid AS (SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM span)
SELECT g.series_id, g.ts, CAST(g.ts AS DATE) AS date,
       CAST(g.ts AS DATE) + CAST(7 - isodow(g.ts) AS INTEGER) AS period_end,
       CAST(isodow(g.ts) AS INTEGER) AS dow, CAST(hour(g.ts) AS INTEGER) AS hour,
       CASE WHEN hc.ts IS NULL THEN 0 ELSE hc.n END AS n, hc.ts IS NULL AS filled
FROM grid g LEFT JOIN hc USING (series_id, ts)
