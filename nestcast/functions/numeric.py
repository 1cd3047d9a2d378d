"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that it is skipped by aggregates instead of poisoning them."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Round half to even after scaling by 10**decimals, as NumPy's ``round`` does.

    ``bround`` works on the decimal text of the double, so 1.015 goes to 1.02 with it and
    to 1.01 here; scaling first is the behaviour forecast reports are compared against.
    """
    scale = float(10**decimals)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator, also under ANSI mode."""
    return F.try_divide(col(num), col(den))


def ceil_sum(c: str | Column) -> Column:
    """Ceiling of a floating-point sum after rounding it to 6 decimals.

    Summation order changes the last bits of a float sum; rounding first keeps that
    noise from adding a whole unit when the exact total is an integer.
    """
    return F.ceil(F.round(F.coalesce(F.sum(col(c)), F.lit(0.0)), 6)).cast("long")


def explode_int_range(df, start: str, end: str, out: str, chunk: int = 4096):
    """Return ``df`` with one row per integer ``out`` in [start, end] (bigint columns).

    Two-level explode: at most ``chunk`` values are materialised in one array, so a gap
    of millions of bins does not build one giant array in a task.
    """
    c0 = "__chunk"
    base = F.col(start).cast("long")
    stop = F.col(end).cast("long")
    df = df.withColumn(
        c0,
        F.explode(
            F.when(
                stop >= base,
                F.sequence(F.lit(0).cast("long"), F.floor((stop - base) / F.lit(chunk)).cast("long")),
            ).otherwise(F.array().cast("array<bigint>"))
        ),
    )
    lo = base + F.col(c0) * F.lit(chunk)
    hi = F.least(stop, lo + F.lit(chunk - 1))
    return df.withColumn(out, F.explode(F.sequence(lo, hi))).drop(c0)


def order_key(c: str | Column) -> Column:
    """A bigint whose order is the numeric order of the double ``c``; equal values, and
    only those, share a key (-0.0 and 0.0 are one value; NULL stays NULL).

    For |x| it is the IEEE 754 bit pattern (biased exponent * 2**52 + fraction), built
    from exact steps only: ``pow(2, e)`` is exact for an integer ``e`` whenever the power
    is a double, and dividing by a power of two is exact. ``log2`` only guesses the
    exponent, which is then corrected by comparison. Negative values get the negated key.
    """
    x = col(c).cast("double")
    a = F.abs(x)
    guess = F.floor(F.log2(a))
    e = (F.when(F.pow(F.lit(2.0), guess) > a, guess - 1)
         .when(F.pow(F.lit(2.0), guess + 1) <= a, guess + 1)
         .otherwise(guess))
    normal = (e + 1023) * F.lit(2**52) + ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(float(2**52))).cast("long")
    subnormal = (a / F.pow(F.lit(2.0), F.lit(-1074))).cast("long")
    mag = (F.when(a == 0, F.lit(0).cast("long"))
           .when(a == F.lit(float("inf")), F.lit(2047 * 2**52))
           .when(a < F.lit(2.0**-1022), subnormal)
           .otherwise(normal.cast("long")))
    return F.when(x < 0, -mag).otherwise(mag)


def from_order_key(k: str | Column) -> Column:
    """The double whose ``order_key`` is ``k`` (exact: powers of two and integer
    fractions below 2**53 are represented exactly)."""
    k = col(k).cast("long")
    mag = F.abs(k)
    field = F.shiftright(mag, 52)
    frac = (mag - F.shiftleft(field, 52)).cast("double")
    a = (F.when(field == 0, frac * F.pow(F.lit(2.0), F.lit(-1074)))
         .when(field == 2047, F.lit(float("inf")))
         .otherwise((F.lit(1.0) + frac / F.lit(float(2**52))) * F.pow(F.lit(2.0), field - 1023)))
    return F.when(k < 0, -a).otherwise(a)
