WITH yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(((SELECT min(year(date)) FROM hourly_counts)) - 1, ((SELECT max(year(date)) FROM hourly_counts) + 1) + 2)),
fixed AS (
    SELECT make_date(y, f.mo, f.dy) AS h FROM yrs,
        (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) f(mo, dy, since)
    WHERE y >= f.since
),
observed AS (
    SELECT h FROM fixed
    UNION SELECT h - 1 FROM fixed WHERE isodow(h) = 6
    UNION SELECT h + 1 FROM fixed WHERE isodow(h) = 7
),
nth AS (
    SELECT make_date(y, r.mo, 1) + CAST((r.wd - isodow(make_date(y, r.mo, 1)) + 7) % 7 + 7 * (r.k - 1) AS INTEGER) AS h
    FROM yrs, (VALUES (1, 1, 3, 1986), (2, 1, 3, 0), (9, 1, 1, 0), (10, 1, 2, 0), (11, 4, 4, 0)) r(mo, wd, k, since)
    WHERE y >= r.since
),
memorial AS (SELECT make_date(y, 5, 31) - CAST(isodow(make_date(y, 5, 31)) - 1 AS INTEGER) AS h FROM yrs),
hol AS (
    SELECT DISTINCT h AS holiday_date FROM (
        SELECT h FROM observed UNION SELECT h FROM nth UNION SELECT h FROM memorial)
    WHERE year(h) BETWEEN ((SELECT min(year(date)) FROM hourly_counts)) AND ((SELECT max(year(date)) FROM hourly_counts) + 1)
), hc AS (
    SELECT DISTINCT series_id, ts, date, period_end, dow, hour, n FROM hourly_counts
)
SELECT series_id, ts, date, CASE WHEN date IN (SELECT holiday_date FROM hol) THEN 8 ELSE dow END AS dow, hour, n FROM hc
