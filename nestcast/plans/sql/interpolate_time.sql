WITH rd AS (
    SELECT DISTINCT ON (reading_id) reading_id, series_id, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM raw_readings
),
b AS (SELECT series_id, last_day(ts) AS month_end, avg(v) AS m FROM rd GROUP BY ALL),
bounds AS (SELECT series_id, min(month_end) AS t0, max(month_end) AS t1 FROM b GROUP BY ALL),
g AS (SELECT series_id, last_day(CAST(unnest(generate_series(t0, t1, INTERVAL 1 MONTH)) AS DATE)) AS month_end
      FROM (SELECT series_id, CAST(date_trunc('month', t0) AS TIMESTAMP) AS t0, CAST(date_trunc('month', t1) AS TIMESTAMP) AS t1 FROM bounds)),
gm AS (SELECT g.series_id, g.month_end, b.m FROM g LEFT JOIN b USING (series_id, month_end)),
nb AS (
    SELECT *,
        max(CASE WHEN m IS NOT NULL THEN month_end END) OVER (PARTITION BY series_id ORDER BY month_end
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        min(CASE WHEN m IS NOT NULL THEN month_end END) OVER (PARTITION BY series_id ORDER BY month_end
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tn
    FROM gm
),
nv AS (
    SELECT nb.*, bp.m AS vp, bn.m AS vn FROM nb
    LEFT JOIN b bp ON bp.series_id = nb.series_id AND bp.month_end = nb.tp
    LEFT JOIN b bn ON bn.series_id = nb.series_id AND bn.month_end = nb.tn
)
SELECT series_id, month_end,
       CASE WHEN m IS NOT NULL THEN m
            WHEN tp IS NOT NULL AND tn IS NOT NULL THEN vp + (vn - vp) * (month_end - tp) / (tn - tp)
            WHEN tp IS NOT NULL THEN vp END AS value_interp
FROM nv
