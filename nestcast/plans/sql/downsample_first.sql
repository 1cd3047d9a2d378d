WITH rd AS (
    SELECT DISTINCT ON (reading_id) reading_id, series_id, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM raw_readings
),
b AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(v) AS m FROM rd GROUP BY ALL),
bounds AS (SELECT series_id, min(ts) AS t0, max(ts) AS t1 FROM b GROUP BY ALL),
g AS (SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds),
gm AS (SELECT g.series_id, g.ts, b.m FROM g LEFT JOIN b USING (series_id, ts)),
nb AS (
    SELECT *,
        max(CASE WHEN m IS NOT NULL THEN ts END) OVER (PARTITION BY series_id ORDER BY ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        min(CASE WHEN m IS NOT NULL THEN ts END) OVER (PARTITION BY series_id ORDER BY ts
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tn
    FROM gm
),
nv AS (
    SELECT nb.*, bp.m AS vp, bn.m AS vn FROM nb
    LEFT JOIN b bp ON bp.series_id = nb.series_id AND bp.ts = nb.tp
    LEFT JOIN b bn ON bn.series_id = nb.series_id AND bn.ts = nb.tn
),
filled AS (SELECT series_id, ts, CASE WHEN m IS NOT NULL THEN m
         WHEN tp IS NOT NULL AND tn IS NOT NULL
              THEN vp + (vn - vp) * epoch(ts - tp) / epoch(tn - tp)
         WHEN tp IS NOT NULL THEN vp END AS value_interp FROM nv)
SELECT series_id, date_trunc('day', ts) AS ts, arg_min(value_interp, ts) FILTER (WHERE value_interp IS NOT NULL) AS value
FROM filled GROUP BY ALL
