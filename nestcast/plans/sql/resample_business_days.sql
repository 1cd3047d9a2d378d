WITH rd AS (
    SELECT DISTINCT ON (reading_id) reading_id, series_id, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM raw_readings
),
d AS (SELECT series_id, (ts::date - DATE '1970-01-05') AS days, v FROM rd),
b AS (
    SELECT series_id,
           CAST(floor(days / 7.0) AS BIGINT) * 5 + least(days - CAST(floor(days / 7.0) AS BIGINT) * 7, 4) AS i,
           avg(v) AS m
    FROM d GROUP BY ALL
),
bounds AS (SELECT series_id, min(i) AS i0, max(i) AS i1 FROM b GROUP BY ALL),
g AS (SELECT series_id, unnest(generate_series(i0, i1)) AS i FROM bounds),
gm AS (SELECT g.series_id, g.i, b.m FROM g LEFT JOIN b USING (series_id, i)),
nb AS (
    SELECT *,
        max(CASE WHEN m IS NOT NULL THEN i END) OVER (PARTITION BY series_id ORDER BY i
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ip,
        min(CASE WHEN m IS NOT NULL THEN i END) OVER (PARTITION BY series_id ORDER BY i
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS inx
    FROM gm
),
nv AS (
    SELECT nb.*, bp.m AS vp, bn.m AS vn FROM nb
    LEFT JOIN b bp ON bp.series_id = nb.series_id AND bp.i = nb.ip
    LEFT JOIN b bn ON bn.series_id = nb.series_id AND bn.i = nb.inx
)
SELECT series_id,
       DATE '1970-01-05' + CAST(floor(i / 5.0) * 7 + (i - floor(i / 5.0) * 5) AS INTEGER) AS day,
       CASE WHEN m IS NOT NULL THEN m
            WHEN ip IS NOT NULL AND inx IS NOT NULL THEN vp + (vn - vp) * (i - ip) / (inx - ip)
            WHEN ip IS NOT NULL THEN vp END AS value_interp
FROM nv
