"""Calendar column expressions: parsing, week and month bounds, calendar parts.

All arithmetic is on ``date`` and ``timestamp_ntz`` values, so no time zone is ever
applied: a timestamp is a wall-clock reading and stays one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestcast.functions.numeric import col

# A date written year-month-day with a four-digit year and one- or two-digit month and
# day, optionally followed by 'T' or a space and a time hh:mm or hh:mm:ss.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _trimmed(text: str | Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def parse_iso_date(text: str | Column) -> Column:
    """Date of a year-month-day string after trimming white space; NULL when invalid.

    An impossible calendar date (2023-02-29, 2024-13-01) is NULL, as is any other
    layout (day first, compact digits, words, empty text). A trailing time is ignored.
    """
    t = _trimmed(text)
    ok = t.rlike(ISO_DATE_PATTERN)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(t, ISO_DATE_PATTERN, 1),
        F.regexp_extract(t, ISO_DATE_PATTERN, 2),
        F.regexp_extract(t, ISO_DATE_PATTERN, 3),
    )
    return F.when(ok, F.try_to_date(ymd, "yyyy-M-d"))


def parse_iso_timestamp(text: str | Column) -> Column:
    """Timestamp (no zone) of a valid year-month-day string, with its time of day if given.

    Midnight when no time follows the date; NULL when the date is invalid or the time is
    not a real time of day.
    """
    t = _trimmed(text)
    d = parse_iso_date(t)
    hh = F.regexp_extract(t, ISO_DATE_PATTERN, 4)
    mm = F.regexp_extract(t, ISO_DATE_PATTERN, 5)
    ss = F.regexp_extract(t, ISO_DATE_PATTERN, 6)
    has_time = hh != F.lit("")
    sec = F.when(ss == F.lit(""), F.lit(0)).otherwise(ss.cast("int"))
    at_time = F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), hh.cast("int"), mm.cast("int"), sec
    )
    return F.when(
        d.isNotNull(),
        F.when(has_time, at_time).otherwise(F.to_timestamp_ntz(d.cast("string"))),
    )


def iso_weekday(d: str | Column) -> Column:
    """Day of week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(d)) + F.lit(1)).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date."""
    d = col(d)
    return F.date_sub(d, F.weekday(d))


def week_end(d: str | Column) -> Column:
    """The Sunday on or after the date, the last day of its Monday-to-Sunday week."""
    d = col(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_end(d: str | Column) -> Column:
    return F.last_day(col(d))


PERIOD_UNITS = ("day", "week", "month_start", "month_end")


def period_label(d: str | Column, unit: str = "week") -> Column:
    """The label of the period holding a date: the date itself (``day``), the week's
    Sunday (``week``), or the first or last day of the month (``month_start``,
    ``month_end``), matching how a period forecast dates its rows."""
    if unit == "day":
        return col(d)
    if unit == "week":
        return week_end(d)
    if unit == "month_start":
        return month_start(d)
    if unit == "month_end":
        return month_end(d)
    raise ValueError(f"unknown period unit {unit!r}; use one of {PERIOD_UNITS}")


def hour_of(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def ntz_from_micros(us: str | Column) -> Column:
    """Zone-free timestamp that lies ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", col(us), F.expr(EPOCH_NTZ))


def with_calendar_parts(df, ts_col: str, date: str = "date", hour: str = "hour", dow: str = "dow",
                        period_end: str | None = None):
    """Add the date, hour 0-23, weekday (Monday 1) and optionally the week's Sunday."""
    out = (
        df.withColumn(date, F.to_date(F.col(ts_col)))
        .withColumn(hour, hour_of(ts_col))
        .withColumn(dow, iso_weekday(date))
    )
    if period_end:
        out = out.withColumn(period_end, week_end(date))
    return out
