"""Holiday flags and the holiday day class for hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcast.functions.holidays import is_us_federal_holiday

HOLIDAY_DAY_CLASS = 8


def holiday_flag(df: DataFrame, date_col: str, out: str = "is_holiday",
                 holidays: DataFrame | None = None, holiday_col: str = "holiday_date") -> DataFrame:
    """Add boolean ``out``: the row's date (time of day ignored) is a holiday.

    Without ``holidays`` the US federal rules are evaluated as an expression, with no
    join. A caller's own calendar (other countries, years before the current rules) is
    joined on the date after removing repeated dates, so no row is ever multiplied.
    """
    if holidays is None:
        return df.withColumn(out, F.coalesce(is_us_federal_holiday(date_col), F.lit(False)))
    cal = holidays.select(F.to_date(F.col(holiday_col)).alias("_hd")).distinct().withColumn(
        "_hit", F.lit(True)
    )
    return (
        df.join(cal, F.to_date(F.col(date_col)) == F.col("_hd"), "left")
        .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_hd", "_hit")
    )


def holiday_dow_recode(df: DataFrame, date_col: str, dow_col: str,
                       code: int | None = HOLIDAY_DAY_CLASS, holidays: DataFrame | None = None) -> DataFrame:
    """Overwrite ``dow_col`` with ``code`` on holiday rows; ``code=None`` leaves it alone."""
    if code is None:
        return df
    flagged = holiday_flag(df, date_col, "_is_hol", holidays)
    return flagged.withColumn(
        dow_col, F.when(F.col("_is_hol"), F.lit(code)).otherwise(F.col(dow_col)).cast("int")
    ).drop("_is_hol")


def holiday_row_count(df: DataFrame, keys: list[str], date_col: str,
                      holidays: DataFrame | None = None) -> DataFrame:
    """Per key: ``holiday_rows`` on holidays and ``rows`` in total."""
    flagged = holiday_flag(df, date_col, "_is_hol", holidays)
    return flagged.groupBy(*keys).agg(
        F.count_if(F.col("_is_hol")).alias("holiday_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
