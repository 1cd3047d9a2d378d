WITH ds0 AS (
    SELECT lookup_id, date_str, source, trim(date_str) AS t FROM date_strings
),
ds1 AS (
    SELECT *, CASE WHEN regexp_matches(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN TRY_CAST(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1) AS INTEGER) END AS yy,
              TRY_CAST(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2) AS INTEGER) AS mm,
              TRY_CAST(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3) AS INTEGER) AS dd
    FROM ds0
),
ds2 AS (
    SELECT *, CASE WHEN yy IS NOT NULL AND mm BETWEEN 1 AND 12 AND dd >= 1
                        AND dd <= day(last_day(make_date(yy, CASE WHEN mm BETWEEN 1 AND 12 THEN mm ELSE 1 END, 1)))
                   THEN make_date(yy, mm, dd) END AS d
    FROM ds1
)
SELECT lookup_id, d AS date, d - CAST(isodow(d) - 1 AS INTEGER) AS sow, d + CAST(7 - isodow(d) AS INTEGER) AS eow,
       CAST(date_trunc('month', d) AS DATE) AS som, last_day(d) AS eom, CAST(isodow(d) AS INTEGER) AS dow,
       d IS NOT NULL AS valid
FROM ds2
