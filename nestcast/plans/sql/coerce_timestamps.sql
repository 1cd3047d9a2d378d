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
),
ds3 AS (
    SELECT *, regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4) AS hh, regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5) AS mi,
           regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6) AS ss
    FROM ds2
)
SELECT lookup_id,
       CASE WHEN d IS NULL THEN NULL
            WHEN hh = '' THEN CAST(d AS TIMESTAMP)
            WHEN TRY_CAST(hh AS INTEGER) < 24 AND TRY_CAST(mi AS INTEGER) < 60 AND TRY_CAST(coalesce(nullif(ss, ''), '0') AS INTEGER) < 60
            THEN CAST(d AS TIMESTAMP) + to_hours(TRY_CAST(hh AS INTEGER)) + to_minutes(TRY_CAST(mi AS INTEGER))
                 + to_seconds(TRY_CAST(coalesce(nullif(ss, ''), '0') AS INTEGER))
       END AS ts, source
FROM ds3
