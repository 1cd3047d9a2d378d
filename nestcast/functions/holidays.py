"""US federal holidays (5 U.S.C. 6103) as a pure column expression.

Testing a date against the rules needs no lookup table and no join: it stays inside
whole-stage code generation and costs the same per row at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestcast.functions.numeric import col

# Fixed-date holidays as (month, day, first year observed); the observed rule moves a
# Saturday holiday to the Friday before and a Sunday holiday to the Monday after,
# and both the holiday and its observed day count.
FIXED_HOLIDAYS = [
    (1, 1, None),    # New Year's Day
    (6, 19, 2021),   # Juneteenth National Independence Day
    (7, 4, None),    # Independence Day
    (11, 11, None),  # Veterans Day
    (12, 25, None),  # Christmas Day
]

# Floating holidays as (month, weekday with Monday 0, first day-of-month, last
# day-of-month, first year observed): the n-th weekday of a month falls on days
# 7n-6 to 7n, and a last weekday of a 31-day month on days 25 to 31.
FLOATING_HOLIDAYS = [
    (1, 0, 15, 21, 1986),   # Birthday of Martin Luther King, Jr.: third Monday of January
    (2, 0, 15, 21, None),   # Washington's Birthday: third Monday of February
    (5, 0, 25, 31, None),   # Memorial Day: last Monday of May
    (9, 0, 1, 7, None),     # Labor Day: first Monday of September
    (10, 0, 8, 14, None),   # Columbus Day: second Monday of October
    (11, 3, 22, 28, None),  # Thanksgiving Day: fourth Thursday of November
]


def _is_fixed(d: Column) -> Column:
    cond = F.lit(False)
    for month, day, since in FIXED_HOLIDAYS:
        c = (F.month(d) == month) & (F.dayofmonth(d) == day)
        if since is not None:
            c = c & (F.year(d) >= since)
        cond = cond | c
    return cond


def is_us_federal_holiday(d: str | Column) -> Column:
    """True when the date is a US federal holiday or the observed day of one.

    Time of day is ignored when a timestamp is passed. NULL in, NULL out.
    """
    d = F.to_date(col(d))
    wd = F.weekday(d)
    fixed = _is_fixed(d)
    observed_friday = (wd == 4) & _is_fixed(F.date_add(d, 1))
    observed_monday = (wd == 0) & _is_fixed(F.date_sub(d, 1))
    floating = F.lit(False)
    for month, weekday, first, last, since in FLOATING_HOLIDAYS:
        c = (F.month(d) == month) & (wd == weekday) & F.dayofmonth(d).between(first, last)
        if since is not None:
            c = c & (F.year(d) >= since)
        floating = floating | c
    return F.when(d.isNotNull(), fixed | observed_friday | observed_monday | floating)
