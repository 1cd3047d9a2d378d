"""Resampling irregular series to a dense grid of bins and filling the gaps.

Plan shape. Readings are first reduced to one row per (keys, bin) with a partial
``avg`` aggregate, so a series holding a large share of all readings still has only
one row per bin: the hot series is absorbed by map-side aggregation, and everything
afterwards works on bins (bounded by time span / bin width), never on readings.

Bins with a mean are *knots*. Windows over blocks of a series' bins (ordered by bin),
each block padded with a few knots of its neighbours, give each knot its neighbours;
each knot then emits the bins up to the next knot with a generator, so the dense grid
is produced by ``explode`` rather than by joining a calendar against the data, and no
task holds more than one block of one series. Leading bins are emitted by the first knot and
trailing bins by the last. A series without any knot emits its grid from its first
bin. Fill methods differ only in the expression evaluated on each emitted bin.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcast.functions.dates import ntz_from_micros, week_end
from nestcast.functions.numeric import explode_int_range, nan_to_null, round_half_even

US_PER = {"us": 1, "ms": 1000, "S": 10**6, "s": 10**6, "T": 60 * 10**6, "min": 60 * 10**6,
          "H": 3600 * 10**6, "h": 3600 * 10**6, "D": 86400 * 10**6}
DAY_US = 86400 * 10**6
STEP_US = {"second": 10**6, "minute": 60 * 10**6, "hour": 3600 * 10**6, "day": DAY_US, "week": 7 * DAY_US}
BDAY_EPOCH = "1970-01-05"  # the first Monday after the epoch, business day 0

# Calendar frequencies: months per bin and which end labels the bin.
CALENDAR = {
    "B": ("bday", None),
    "W": ("week", None), "W-SUN": ("week", None),
    "M": ("month", "end"), "ME": ("month", "end"), "MS": ("month", "start"),
    "Q": ("quarter", "end"), "QE": ("quarter", "end"), "QS": ("quarter", "start"),
    "Y": ("year", "end"), "YE": ("year", "end"), "A": ("year", "end"), "YS": ("year", "start"),
}

METHODS = ("none", "linear", "time", "index", "values", "pad", "ffill", "backfill", "bfill",
           "nearest", "zero", "slinear", "quadratic", "pchip", "akima", "polynomial", "cubic", "spline")


class Freq(NamedTuple):
    kind: str  # "fixed", "bday", "week", "month", "quarter" or "year"
    width_us: int = 0
    anchor: str | None = None

    @property
    def is_calendar(self) -> bool:
        return self.kind != "fixed"


def parse_freq(freq: str) -> Freq:
    """A bin width such as ``"1h"``, ``"15min"``, ``"2D"``, or a calendar unit ``"B"``
    (business days), ``"W"``, ``"M"``, ``"Q"``, ``"Y"`` and their variants."""
    f = freq.strip()
    if f in CALENDAR:
        kind, anchor = CALENDAR[f]
        return Freq(kind, 0, anchor)
    m = re.fullmatch(r"(\d*)\s*(us|ms|S|s|T|min|H|h|D)", f)
    if not m:
        raise ValueError(f"unsupported frequency {freq!r}")
    n = int(m.group(1) or 1)
    if n <= 0:
        raise ValueError("frequency multiple must be positive")
    return Freq("fixed", n * US_PER[m.group(2)])


def bin_index(ts: Column, f: Freq, origin_us: Column | None = None) -> Column:
    """Integer bin of a timestamp; fixed bins count from ``origin_us`` (default: epoch)."""
    if f.kind == "fixed":
        us = micros_since_epoch_col(ts)
        if origin_us is not None:
            us = us - origin_us
        return F.floor(us / F.lit(f.width_us)).cast("long")
    d = F.to_date(ts)
    if f.kind == "bday":
        # Business days counted from Monday 1970-01-05; Saturday and Sunday fall into the
        # Friday before, whose bin runs until Monday.
        days = F.datediff(d, F.lit(BDAY_EPOCH).cast("date"))
        weeks = F.floor(days / F.lit(7))
        return (weeks * 5 + F.least(days - weeks * 7, F.lit(4))).cast("long")
    if f.kind == "week":
        return F.floor(F.datediff(week_end(d), F.lit("1970-01-04").cast("date")) / F.lit(7)).cast("long")
    months = {"month": 1, "quarter": 3, "year": 12}[f.kind]
    return F.floor((F.year(d) * 12 + F.month(d) - 1) / F.lit(months)).cast("long")


def micros_since_epoch_col(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), ts)


def bin_label(i: Column, f: Freq, origin_us: Column | None = None) -> Column:
    """Label of bin ``i``: start time for fixed bins, the anchor date for calendar bins."""
    if f.kind == "fixed":
        us = i * F.lit(f.width_us)
        if origin_us is not None:
            us = us + origin_us
        return ntz_from_micros(us)
    if f.kind == "bday":
        return F.date_add(F.lit(BDAY_EPOCH).cast("date"),
                          (F.floor(i / F.lit(5)) * 7 + F.pmod(i, F.lit(5))).cast("int"))
    if f.kind == "week":
        return F.date_add(F.lit("1970-01-04").cast("date"), (i * 7).cast("int"))
    months = {"month": 1, "quarter": 3, "year": 12}[f.kind]
    first_month = i * months
    start = F.make_date((F.floor(first_month / 12)).cast("int"), (F.pmod(first_month, F.lit(12)) + 1).cast("int"), F.lit(1))
    if f.anchor == "start":
        return start
    return F.last_day(F.add_months(start, months - 1))


def label_days(i: Column, f: Freq) -> Column:
    """Elapsed-time abscissa of bin ``i`` in days since 1970-01-01 (for the ``time`` method)."""
    if f.kind == "fixed":
        return i * F.lit(f.width_us / DAY_US)
    return F.datediff(bin_label(i, f), F.lit("1970-01-01").cast("date")).cast("double")


def bin_means(df: DataFrame, keys: list[str], ts_col: str, value_col: str, freq: str = "1h",
              dedup_on: list[str] | None = None) -> DataFrame:
    """One row per (keys, ``_bin``) holding any reading: ``_mean`` of non-missing values.

    Fixed widths that divide a day are counted from any midnight (the epoch). Other
    fixed widths count from midnight of each series' first day, which costs one extra
    per-series aggregate joined back.

    ``dedup_on`` names id columns whose repeated rows are copies of one reading; each is
    kept once. Both steps are aggregates with map-side partial aggregation: copies
    collapse inside each input task before the shuffle, and a busy series is reduced to
    one partial mean per bin, so neither a hot series nor a hot group of copies
    concentrates in one task.
    """
    f = parse_freq(freq)
    v = nan_to_null(F.col(value_col))
    ids = list(dedup_on or [])
    src = df.select(*keys, *ids, F.col(ts_col).alias("_ts"), v.alias("_v"))
    group = [*keys, "_bin"]
    if _has_own_origin(f):
        src = src.join(_first_days(src, keys, "_ts"), keys, "inner").withColumn("_bin", bin_index(F.col("_ts"), f, F.col("_origin")))
        group.append("_origin")
    else:
        src = src.withColumn("_bin", bin_index(F.col("_ts"), f))
    if ids:
        src = src.groupBy(*group, *ids).agg(F.first("_v").alias("_v"))
    return src.groupBy(*group).agg(F.avg("_v").alias("_mean"))


def _has_own_origin(f: Freq) -> bool:
    """Whether bins count from each series' first day, as their width doesn't divide a day."""
    return f.kind == "fixed" and DAY_US % f.width_us != 0


def _first_days(df: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Per key: ``_origin``, the midnight before its first timestamp, in microseconds."""
    first = F.floor(micros_since_epoch_col(F.min(F.col(ts_col))) / F.lit(DAY_US)) * F.lit(DAY_US)
    return df.groupBy(*keys).agg(first.alias("_origin"))


HALO = 4           # knots borrowed from neighbouring blocks, enough for every slope rule
BLOCK_BINS = 4096  # bins per block of a series' grid
# Knots borrowed on each side by a block of the interpolating cubic spline. Its curvature
# equations are diagonally dominant with ratio at most 1/2, so the choice of end condition
# at a borrowed edge changes a block's own knots by at most 2**-64 of the curvature scale:
# the block-wise solve equals the whole-series solve to double precision.
SPLINE_HALO = 64


def _bounds(binned: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: first and last bin of the grid and the number of bins with a mean."""
    extra = [c for c in ("_origin",) if c in binned.columns]
    return binned.groupBy(*keys, *extra).agg(
        F.min("_bin").alias("_gmin"), F.max("_bin").alias("_gmax"), F.count("_mean").alias("_nk"))


def _with_halo(knots: DataFrame, keys: list[str], halo: int = HALO, block: int | None = None) -> DataFrame:
    """Knots cut into blocks of ``block`` bins, each block also holding, as ``_halo`` rows,
    the ``halo`` knots before and after it (taken from the nearest non-empty blocks).

    Windows partitioned by (keys, ``_blk``) then see every neighbour a knot's rule needs,
    while no task holds more than one block of one series, however long the series is.
    """
    block = block or BLOCK_BINS
    fields = ["_bin"] + [c for c in knots.columns if c not in keys and c != "_bin"]
    # One exchange on (keys, block) feeds both the halo summary and the knots themselves,
    # so the work upstream of it runs once.
    k = knots.withColumn("_blk", F.floor(F.col("_bin") / F.lit(block)).cast("long")).repartition(*keys, "_blk")
    asc = Window.partitionBy(*keys, "_blk").orderBy("_bin")
    desc = Window.partitionBy(*keys, "_blk").orderBy(F.col("_bin").desc())
    ranked = k.withColumn("_ra", F.row_number().over(asc)).withColumn("_rd", F.row_number().over(desc))
    row = F.struct(*fields)
    per_block = ranked.groupBy(*keys, "_blk").agg(
        F.sort_array(F.collect_list(F.when(F.col("_ra") <= halo, row))).alias("_head"),
        F.sort_array(F.collect_list(F.when(F.col("_rd") <= halo, row))).alias("_tail"),
    )
    blocks = Window.partitionBy(*keys).orderBy("_blk")
    before = F.flatten(F.collect_list("_tail").over(blocks.rowsBetween(-halo, -1)))
    after = F.flatten(F.collect_list("_head").over(blocks.rowsBetween(1, halo)))
    per_block = per_block.select(*keys, "_blk", before.alias("_b"), after.alias("_a"))
    borrowed = F.concat(F.slice("_b", F.greatest(F.size("_b") - F.lit(halo - 1), F.lit(1)), halo),
                        F.slice("_a", 1, halo))
    halo_rows = (
        per_block.select(*keys, "_blk", F.explode(borrowed).alias("_s"))
        .select(*keys, "_blk", *[F.col(f"_s.{c}").alias(c) for c in fields])
        .withColumn("_halo", F.lit(True))
        .repartition(*keys, "_blk")
    )
    return k.withColumn("_halo", F.lit(False)).unionByName(halo_rows)


def _knot_neighbours(knots: DataFrame, keys: list[str], depth: int = 1, cols=("_bin", "_x", "_mean")) -> DataFrame:
    """Add ``<c>_p<k>`` and ``<c>_n<k>``: the k-th previous and next knot (k <= depth)."""
    w = Window.partitionBy(*keys, "_blk").orderBy("_bin")
    out = knots
    for k in range(1, depth + 1):
        for c in cols:
            out = out.withColumn(f"{c}_p{k}", F.lag(c, k).over(w)).withColumn(f"{c}_n{k}", F.lead(c, k).over(w))
    return out


def _secant(x0: str, y0: str, x1: str, y1: str) -> Column:
    return (F.col(y1) - F.col(y0)) / (F.col(x1) - F.col(x0))


def _pchip_slopes(k: DataFrame) -> DataFrame:
    """Knot slopes of the Fritsch-Butland monotone cubic (as in SciPy's PCHIP)."""
    k = k.withColumns({
        "_dp": _secant("_x_p1", "_mean_p1", "_x", "_mean"),       # secant before the knot
        "_dn": _secant("_x", "_mean", "_x_n1", "_mean_n1"),       # secant after the knot
        "_dp2": _secant("_x_p2", "_mean_p2", "_x_p1", "_mean_p1"),
        "_dn2": _secant("_x_n1", "_mean_n1", "_x_n2", "_mean_n2"),
        "_hp": F.col("_x") - F.col("_x_p1"),
        "_hn": F.col("_x_n1") - F.col("_x"),
    })
    dp, dn, hp, hn = (F.col(c) for c in ("_dp", "_dn", "_hp", "_hn"))
    w1 = F.lit(2.0) * hn + hp
    w2 = hn + F.lit(2.0) * hp
    interior = F.when((dp * dn) <= 0, F.lit(0.0)).otherwise((w1 + w2) / (w1 / dp + w2 / dn))

    def edge(h0, h1, m0, m1):
        d = ((F.lit(2.0) * h0 + h1) * m0 - h0 * m1) / (h0 + h1)
        return (
            F.when(F.signum(d) != F.signum(m0), F.lit(0.0))
            .when((F.signum(m0) != F.signum(m1)) & (F.abs(d) > F.lit(3.0) * F.abs(m0)), F.lit(3.0) * m0)
            .otherwise(d)
        )

    # Both edge slopes are columns of their own: in one expression they'd be too much to compile.
    k = k.withColumns({"_first": edge(hn, F.col("_x_n2") - F.col("_x_n1"), dn, F.col("_dn2")),
                       "_last": edge(hp, F.col("_x_p1") - F.col("_x_p2"), dp, F.col("_dp2"))})
    two = F.col("_nk") == 2
    slope = (
        F.when(two & F.col("_bin_n1").isNotNull(), dn)
        .when(two, dp)
        .when(F.col("_bin_p1").isNull(), F.col("_first"))
        .when(F.col("_bin_n1").isNull(), F.col("_last"))
        .otherwise(interior)
    )
    return k.withColumn("_d", slope).drop("_dp", "_dn", "_dp2", "_dn2", "_hp", "_hn", "_first", "_last")


def _akima_slopes(k: DataFrame, keys: list[str]) -> DataFrame:
    """Knot slopes of Akima's (1970) interpolant, with SciPy's end extrapolation."""
    dm2 = _secant("_x_p2", "_mean_p2", "_x_p1", "_mean_p1")
    dm1 = _secant("_x_p1", "_mean_p1", "_x", "_mean")
    d0 = _secant("_x", "_mean", "_x_n1", "_mean_n1")
    dp1 = _secant("_x_n1", "_mean_n1", "_x_n2", "_mean_n2")
    k = k.withColumn("_dm1", F.coalesce(dm1, F.lit(2.0) * d0 - dp1))
    k = k.withColumn("_d0", F.coalesce(d0, F.lit(2.0) * dm1 - dm2))
    k = k.withColumn("_dm2", F.coalesce(dm2, F.lit(2.0) * F.col("_dm1") - F.col("_d0")))
    k = k.withColumn("_dp1", F.coalesce(dp1, F.lit(2.0) * F.col("_d0") - F.col("_dm1")))
    f1 = F.abs(F.col("_dp1") - F.col("_d0"))
    f2 = F.abs(F.col("_dm1") - F.col("_dm2"))
    k = k.withColumn("_f1", f1).withColumn("_f2", f2)
    top = k.where(~F.col("_halo")).groupBy(*keys).agg(F.max(F.col("_f1") + F.col("_f2")).alias("_f12max"))
    k = k.join(top, keys, "left")
    f12 = F.col("_f1") + F.col("_f2")
    t = F.when(f12 > F.lit(1e-9) * F.col("_f12max"),
               (F.col("_f1") * F.col("_dm1") + F.col("_f2") * F.col("_d0")) / f12
               ).otherwise(F.lit(0.5) * (F.col("_dm1") + F.col("_d0")))
    two = F.col("_nk") == 2
    line = F.coalesce(d0, dm1)
    return k.withColumn("_d", F.when(two, line).otherwise(t)).drop("_dm1", "_d0", "_dm2", "_dp1", "_f1", "_f2", "_f12max")


def hermite(x: Column, x0: Column, y0: Column, d0: Column, x1: Column, y1: Column, d1: Column) -> Column:
    """Cubic Hermite value at x on the piece from (x0, y0, slope d0) to (x1, y1, slope d1)."""
    h = x1 - x0
    t = (x - x0) / h
    t2 = t * t
    t3 = t2 * t
    return (
        y0 * (F.lit(2.0) * t3 - F.lit(3.0) * t2 + F.lit(1.0))
        + h * d0 * (t3 - F.lit(2.0) * t2 + t)
        + y1 * (F.lit(-2.0) * t3 + F.lit(3.0) * t2)
        + h * d1 * (t3 - t2)
    )


def fill_gaps(binned: DataFrame, keys: list[str], freq: str = "1h", method: str = "linear",
              order: int = 1, smoothing: float | None = None) -> DataFrame:
    """Dense grid ``(keys, _bin, _mean, value)`` with gaps filled by ``method``.

    Methods: ``none`` (bin means only), ``linear`` (by bin position; trailing bins
    repeat the last mean), ``time``/``index``/``values`` (by elapsed time between bin
    labels), ``pad``/``ffill``, ``backfill``/``bfill``, ``nearest`` (earlier on ties),
    ``zero`` and ``slinear`` (degree 0 and 1 splines, no extrapolation), ``pchip``
    (extrapolates trailing bins), ``akima``, ``polynomial`` (interpolating spline of
    degree ``order``: 0 and 1 are ``zero`` and ``slinear``, 2 is ``quadratic`` with knots
    at the midpoints, 3 is ``cubic`` with not-a-knot ends; up to 5) and ``spline`` (smoothing
    spline of degree ``order``, 1 to 5; observed bins keep their means). Splines are solved
    per block of a series.
    Leading empty bins stay NULL except under backfill.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}")
    if method == "spline" or method == "polynomial" and order > 3:
        from nestcast.operators.block_splines import fill_with_spline
        return fill_with_spline(binned, keys, order, smooth=method == "spline", smoothing=smoothing)
    if method == "polynomial":
        method = {0: "zero", 1: "slinear", 2: "quadratic", 3: "cubic"}[order]
    f = parse_freq(freq)
    i_col = F.col("_bin")
    x_expr = label_days(i_col, f) if method in ("time", "index", "values") else i_col.cast("double")
    b = binned.withColumn("_x", x_expr)
    extra = [c for c in ("_origin",) if c in b.columns]
    bounds = _bounds(b, keys)
    empty_series = bounds.where(F.col("_nk") == 0)
    knots = b.where(F.col("_mean").isNotNull()).select(*keys, *extra, "_bin", "_x", "_mean")
    knots = knots.join(bounds, [*keys, *extra], "inner")

    if method in ("cubic", "quadratic"):
        from nestcast.operators.splines import spline_slopes
        # Local enough to solve block by block: no task holds a whole series.
        quad = method == "quadratic"
        knots = spline_slopes(_with_halo(knots, keys, halo=SPLINE_HALO), keys,
                              quadratic=quad, min_knots=3 if quad else 4)
        for c in ("_d", "_d_p1", "_d_n1"):
            knots = knots.withColumn(c, nan_to_null(c))
    elif method in ("pchip", "akima"):
        knots = _knot_neighbours(_with_halo(knots, keys), keys, 2)
        knots = _pchip_slopes(knots) if method == "pchip" else _akima_slopes(knots, keys)
        w = Window.partitionBy(*keys, "_blk").orderBy("_bin")
        knots = knots.withColumn("_d_n1", F.lead("_d").over(w)).withColumn("_d_p1", F.lag("_d").over(w))
    else:
        knots = _knot_neighbours(_with_halo(knots, keys), keys, 1)
    knots = knots.where(~F.col("_halo"))

    start = F.when(F.col("_bin_p1").isNull(), F.col("_gmin")).otherwise(F.col("_bin"))
    end = F.when(F.col("_bin_n1").isNotNull(), F.col("_bin_n1") - 1).otherwise(F.col("_gmax"))
    # Each knot's neighbours are chosen before its bins are emitted: what is copied to and
    # computed for every bin stays small enough for the JVM to compile.
    has_next = F.col("_bin_n1").isNotNull()
    piece = {"_x0": "_x", "_y0": "_mean", "_x1": "_x_n1", "_y1": "_mean_n1"}
    if method in ("pchip", "akima", "cubic", "quadratic"):
        piece |= {"_d0": "_d", "_d1": "_d_n1"}
    columns = {c: F.col(source) for c, source in piece.items()}
    if method == "pchip":  # trailing bins continue the last piece
        last = {"_x0": "_x_p1", "_y0": "_mean_p1", "_d0": "_d_p1", "_x1": "_x", "_y1": "_mean", "_d1": "_d"}
        columns = {c: F.when(has_next, F.col(piece[c])).otherwise(F.col(source)) for c, source in last.items()}
    knots = knots.select(*keys, *[c for c in extra if c in knots.columns], "_bin", "_mean", "_nk", start.alias("_s"), end.alias("_e"), has_next.alias("_inner"),
                         *[c.alias(name) for name, c in columns.items()])
    grid = explode_int_range(knots, "_s", "_e", "_i")
    i = F.col("_i")
    xi = label_days(i, f) if method in ("time", "index", "values") else i.cast("double")
    own = i == F.col("_bin")
    lead = i < F.col("_bin")
    x0, y0, x1, y1, d0, d1 = (F.col(c) for c in ("_x0", "_y0", "_x1", "_y1", "_d0", "_d1"))
    linear = y0 + (y1 - y0) * (xi - x0) / (x1 - x0)
    null = F.lit(None).cast("double")
    if method == "none":
        inner, trail, before = null, null, null
    elif method in ("linear", "time", "index", "values"):
        inner, trail, before = linear, y0, null
    elif method == "slinear":
        inner, trail, before = linear, null, null
    elif method in ("pad", "ffill"):
        inner, trail, before = y0, y0, null
    elif method == "zero":
        inner, trail, before = y0, null, null
    elif method in ("backfill", "bfill"):
        inner, trail, before = y1, null, y0
    elif method == "nearest":
        inner = F.when((xi - x0) <= (x1 - xi), y0).otherwise(y1)
        trail, before = null, null
    elif method == "pchip":
        inner, trail, before = hermite(xi, x0, y0, d0, x1, y1, d1), None, null
    elif method == "akima":
        inner = hermite(xi, x0, y0, d0, x1, y1, d1)
        trail, before = null, null
    elif method == "quadratic":
        # Two quadratic pieces meeting at the interval's midpoint, fixed by the end values
        # and slopes; they coincide on the first and last interval, which hold no knot.
        h, t, u = x1 - x0, xi - x0, xi - x1
        a = F.lit(2.0) * (y1 - y0) / (h * h) - (F.lit(3.0) * d0 + d1) / (F.lit(2.0) * h)
        b = (d1 - d0) / h - a
        inner = F.when(F.lit(2.0) * t <= h, y0 + d0 * t + a * t * t).otherwise(y1 + d1 * u + b * u * u)
        trail, before = null, null
    else:  # cubic
        inner = hermite(xi, x0, y0, d0, x1, y1, d1)
        trail, before = null, null
    value = F.when(own, F.col("_mean")).when(lead, before)
    if method in ("pchip", "akima"):
        value = value.when(F.col("_nk") < 2, null)
    value = value.otherwise(inner) if trail is None else value.when(F.col("_inner"), inner).otherwise(trail)
    filled = grid.select(
        *keys, *([c for c in ("_origin",) if c in grid.columns]),
        i.alias("_bin"), F.when(own, F.col("_mean")).alias("_mean"), value.alias("value"),
    )
    blanks = explode_int_range(empty_series, "_gmin", "_gmax", "_i").select(
        *keys, *([c for c in ("_origin",) if c in empty_series.columns]),
        F.col("_i").alias("_bin"), null.alias("_mean"), null.alias("value"),
    )
    return filled.unionByName(blanks)


def labelled(grid: DataFrame, keys: list[str], freq: str, label_col: str, value_col: str = "value") -> DataFrame:
    """Replace ``_bin`` by its label and keep ``value`` under ``value_col``."""
    f = parse_freq(freq)
    origin = F.col("_origin") if "_origin" in grid.columns else None
    return grid.select(*keys, bin_label(F.col("_bin"), f, origin).alias(label_col),
                       F.col("value").alias(value_col))


def interpolate(df: DataFrame, keys: list[str], ts_col: str, value_col: str, freq: str = "1h",
                method: str = "linear", order: int = 1, final_freq: str | None = None,
                as_integer: bool = False, label_col: str | None = None) -> DataFrame:
    """Resample to ``freq`` bins, fill gaps, optionally downsample and round.

    Output ``(keys, <label_col or ts_col>, <value_col>_interp)``.
    """
    label_col = label_col or ts_col
    out_col = f"{value_col}_interp"
    grid = fill_gaps(bin_means(df, keys, ts_col, value_col, freq), keys, freq, method, order)
    out = labelled(grid, keys, freq, label_col, out_col)
    if final_freq:
        out = downsample_first(out, keys, label_col, out_col, final_freq)
    if as_integer:
        out = out.withColumn(out_col, round_half_even(F.col(out_col), 0).cast("long"))
    return out


def downsample_first(df: DataFrame, keys: list[str], ts_col: str, value_col: str, freq: str) -> DataFrame:
    """Re-bin a regular series more coarsely, keeping each bin's first non-null value.

    Every coarse bin between the first and last input rows is present (the input is
    dense), NULL when none of its rows has a value.
    """
    f = parse_freq(freq)
    group, origin = [*keys], None
    if _has_own_origin(f):
        df = df.join(_first_days(df, keys, ts_col), keys, "inner")
        group, origin = [*keys, "_origin"], F.col("_origin")
    out = df.groupBy(*group, bin_index(F.col(ts_col), f, origin).alias("_bin")).agg(
        F.min_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(ts_col))).alias(value_col)
    )
    return out.select(*keys, bin_label(F.col("_bin"), f, origin).alias(ts_col), value_col)


def coverage(binned: DataFrame, keys: list[str], freq: str = "1h") -> DataFrame:
    """Per key: grid size, bins with a mean, the longest run of empty bins, first/last label.

    Neighbouring knots come from the blocked windows with a one-knot halo, so a long
    series is spread over tasks like in ``fill_gaps``.
    """
    f = parse_freq(freq)
    extra = [c for c in ("_origin",) if c in binned.columns]
    bounds = _bounds(binned, keys)
    knots = binned.where(F.col("_mean").isNotNull()).select(*keys, *extra, "_bin")
    knots = knots.join(bounds, [*keys, *extra], "inner")
    knots = _knot_neighbours(_with_halo(knots, keys, halo=1), keys, 1, cols=("_bin",)).where(~F.col("_halo"))
    gap = F.greatest(
        F.coalesce(F.col("_bin_n1") - F.col("_bin") - 1, F.col("_gmax") - F.col("_bin")),
        F.when(F.col("_bin_p1").isNull(), F.col("_bin") - F.col("_gmin")).otherwise(F.lit(0)),
    )
    per_knot = knots.groupBy(*keys).agg(F.count(F.lit(1)).alias("observed"), F.max(gap).alias("longest_gap"))
    out = bounds.join(per_knot, keys, "left")
    origin = F.col("_origin") if extra else None
    bins = F.col("_gmax") - F.col("_gmin") + 1
    return out.select(
        *keys,
        bins.alias("bins"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
        F.coalesce(F.col("longest_gap"), bins).cast("long").alias("longest_gap"),
        bin_label(F.col("_gmin"), f, origin).alias("first_ts"),
        bin_label(F.col("_gmax"), f, origin).alias("last_ts"),
    )


def extract_target_dates(filled: DataFrame, raw: DataFrame, keys: list[str], ts_col: str,
                         value_col: str, step: str = "1 day", label: str = "target_date",
                         align: bool = False) -> DataFrame:
    """Look up the filled series at regular targets from each series' first raw time.

    Targets start at the earliest raw timestamp (keeping its time of day) and step by
    ``step`` up to the latest raw timestamp inclusive; each gets the filled value of the
    bin whose label equals it exactly, NULL otherwise. A first reading off the bin grid
    therefore finds no values; ``align=True`` starts the targets at the series' first
    bin label instead, so every target falls on the grid when ``step`` is a multiple of
    the bin width. ``step="M"`` gives the month ends within the days of the readings.
    """
    span = raw.groupBy(*keys).agg(F.min(ts_col).alias("_t0"), F.max(ts_col).alias("_t1"))
    if align:
        first = filled.groupBy(*keys).agg(F.min(ts_col).alias("_f0"))
        span = span.join(first, keys, "inner").select(*keys, F.col("_f0").alias("_t0"), "_t1")
    fixed = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", step)
    if step == "M":
        months = F.sequence(F.trunc(F.to_date("_t0"), "month"), F.trunc(F.to_date("_t1"), "month"), F.expr("interval 1 month"))
        ends = span.select(*keys, F.to_date("_t1").alias("_last"), F.explode(F.transform(months, F.last_day)).alias(label))
        targets = ends.where(F.col(label) <= F.col("_last")).select(*keys, F.to_timestamp_ntz(F.col(label).cast("string")).alias(label))
    elif fixed:
        # Fixed steps are counted and generated in chunks, so a fine step over a long span
        # never builds one huge array; calendar steps (months, years) are few per series.
        step_us = int(fixed.group(1)) * STEP_US[fixed.group(2)]
        counted = span.select(*keys, "_t0", F.lit(0).cast("long").alias("_z"), F.floor(
            F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col("_t1")) / F.lit(step_us)).cast("long").alias("_n"))
        targets = explode_int_range(counted, "_z", "_n", "_k").select(
            *keys, F.timestamp_add("MICROSECOND", F.col("_k") * F.lit(step_us), F.col("_t0")).alias(label))
    else:
        targets = span.select(*keys, F.explode(F.sequence("_t0", "_t1", F.expr(f"interval {step}"))).alias(label))
    values = filled.select(*keys, F.col(ts_col).alias(label), F.col(value_col))
    return targets.join(values, [*keys, label], "left")


def overlay(raw: DataFrame, filled: DataFrame, keys: list[str], ts_col: str, value_col: str,
            filled_col: str, extracted: DataFrame | None = None, extracted_ts: str = "target_date") -> DataFrame:
    """Readings and filled values stacked as ``(keys, ts, value, layer)`` for plotting."""
    orig = raw.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(ts_col).alias("ts"), F.col(value_col).alias("value"), F.lit("Original").alias("layer"))
    interp = filled.where(F.col(filled_col).isNotNull()).select(
        *keys, F.col(ts_col).alias("ts"), F.col(filled_col).alias("value"), F.lit("Interpolated").alias("layer"))
    out = interp.unionByName(orig)
    if extracted is not None:
        out = out.unionByName(extracted.where(F.col(filled_col).isNotNull()).select(
            *keys, F.col(extracted_ts).alias("ts"), F.col(filled_col).alias("value"), F.lit("Extracted").alias("layer")))
    return out

