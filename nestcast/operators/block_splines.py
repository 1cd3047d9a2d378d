"""Interpolating and smoothing splines of any degree, solved in blocks of a series.

A series' knots (bins with a mean) are numbered and cut into blocks of ``SIZE``. Each block
borrows the ``halo`` nearest knots on both sides. What a knot adds to a spline fades with every
knot in between, so a block's own part equals that of a solve over the whole series, and no task
holds a series however long it is.

A smoothing spline of degree k weighs the squared distance from the means against the squared
jumps of the k-th derivative. The weight is set for a whole series, from sums over its blocks, so
that the squared distances add up to the number of means (or to ``smoothing``).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcast.functions.numeric import explode_int_range, nan_to_null
from nestcast.operators import splines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE = 512  # knots of a block
COUNTED = 4096  # bins within which knots are numbered first
INTERPOLATING_HALO = 64
SMOOTHING_HALO = 128
WEIGHTS = 12  # smoothing weights tried for every series
TOGETHER = 50_000  # knots whose blocks a task solves side by side, at least
FADES = 14  # borrowed knots leave at most exp(-FADES) of what lies behind them


def heaviest(degree: int, halo: int = SMOOTHING_HALO) -> float:
    """The largest smoothing weight whose reach the borrowed knots cover."""
    return (halo / FADES * math.sin(math.pi / (2 * degree + 2))) ** (2 * degree + 2)


def tried_weights(degree: int) -> list[float]:
    return np.geomspace(1e-6, heaviest(degree), WEIGHTS).tolist()


def solved(bands: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of symmetric systems that are solved side by side.

    ``bands[i, m, s]`` is element (i + m, i) of system s, ``right[i, s]`` its right side. The loop
    runs over rows with small array steps, so a task keeps to its own core. Equal elements of all
    systems lie side by side in memory, as each step reads them together.
    """
    n, width, systems = bands.shape
    low, out = np.zeros((n + width, width, systems)), np.zeros((n + width, systems))
    low[:n], out[:n] = bands, right
    for i in range(n):
        row = low[i]
        column = row[1:] / row[0]
        for j in range(1, width):
            low[i + j, :width - j] -= column[j - 1:] * row[j]
        out[i + 1:i + width] -= column * out[i]
        row[1:] = column
    out[:n] /= low[:n, 0]
    for i in range(n - 2, -1, -1):
        out[i] -= (low[i, 1:] * out[i + 1:i + width]).sum(axis=0)
    return out[:n]


def _gram(rows: np.ndarray, first: np.ndarray, n: int, width: int) -> np.ndarray:
    """The band of R'R for a matrix R whose row i holds ``rows[i]`` from column ``first[i]`` on."""
    out = np.zeros((n, width))
    for i in range(rows.shape[1]):
        for j in range(i, rows.shape[1]):
            out[:, j - i] += np.bincount(first + i, rows[:, i] * rows[:, j], n)
    return out


class Fit:
    """Splines of one degree through or near the points (x, y)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, degree: int):
        self.y, self.degree, n = y, degree, len(x)
        self.knots = splines.interpolating_knots(x, degree)
        span, self.basis = splines.bspline_basis(self.knots, degree, x)
        self.first = span - degree
        self.near = _gram(self.basis, self.first, n, degree + 2)
        jumps, knots = np.ones((n, 1)), self.knots
        for p in range(degree, -1, -1):  # the last difference is that between neighbouring pieces
            step = np.zeros((len(jumps) - 1, jumps.shape[1] + 1))
            step[:, 1:] += jumps[1:]
            step[:, :-1] -= jumps[:-1]
            jumps = step * p / (knots[p + 1:len(knots) - 1] - knots[1:len(knots) - p - 1])[:, None] if p else step
            knots = knots[1:-1]
        self.rough = _gram(jumps, np.arange(len(jumps)), n, degree + 2)

    def _right(self, y: np.ndarray) -> np.ndarray:
        return sum(np.bincount(self.first + i, self.basis[:, i] * y, len(y)) for i in range(self.degree + 1))

    def at_points(self, coefficients: np.ndarray) -> np.ndarray:
        """Values at the points; several rows of coefficients give as many rows."""
        return sum(coefficients[..., self.first + i] * self.basis[:, i] for i in range(self.degree + 1))

    def distances(self, weights: list[float], own: np.ndarray, solution: np.ndarray | None = None) -> list[float]:
        """Squared distance from the points in ``own`` at each weight; ``solution`` has the coefficients, if known."""
        solution = coefficients([self], [weights])[0] if solution is None else solution
        return ((self.y - self.at_points(solution))[:, own] ** 2).sum(axis=1).tolist()

    def values(self, at: np.ndarray, weight: float = 0.0, solution: np.ndarray | None = None) -> np.ndarray:
        solution = coefficients([self], [[weight]])[0] if solution is None else solution
        return splines.spline_values(self.knots, solution[0], self.degree, at)


def coefficients(fits: list[Fit], weights: list[list[float]]) -> list[np.ndarray]:
    """For each fit one row for each of its smoothing weights; weight 0 goes through all points.

    All systems are solved side by side, the shorter ones filled up with rows of their own.
    """
    weight, longest = np.array(weights, float), max(len(f.y) for f in fits)
    bands = np.zeros((longest, fits[0].near.shape[1], *weight.shape))
    bands[:, 0] = 1
    for i, f in enumerate(fits):
        bands[:len(f.y), :, i] = f.near[..., None] + f.rough[..., None] * weight[i]
    bands = bands.reshape(*bands.shape[:2], -1)

    def solutions(right: Callable[[Fit, int], np.ndarray]) -> np.ndarray:
        rows = np.zeros((longest, *weight.shape))
        for i, f in enumerate(fits):
            rows[:len(f.y), i] = right(f, i)
        return solved(bands, rows.reshape(longest, -1)).reshape(rows.shape)

    out = solutions(lambda f, i: f._right(f.y)[:, None])
    if not weight.all():  # a second solve for what the first left takes away its rounding
        rest = lambda f, i: np.column_stack([np.zeros(len(f.y)) if w else f._right(f.y - f.at_points(c)) for w, c in zip(weight[i], out[:, i].T, strict=True)])
        for _ in range(2):
            out = out + solutions(rest)
    return [np.ascontiguousarray(out[:len(f.y), i].T) for i, f in enumerate(fits)]


def blocks(knots: DataFrame, keys: list[str], halo: int, size: int | None = None) -> DataFrame:
    """``knots`` (keys, _bin, _mean) numbered by ``_at`` and cut by ``_blk``, with borrowed ones.

    Borrowed rows have ``_own`` false. Knots are counted within spans of bins and the counts
    added up, so that numbering them needs no window over a series either.

    Blocks are spread over all shuffle partitions: few bytes, but much work, so they must not be
    merged. All steps on blocks start from this one shuffle.
    """
    size = max(size or SIZE, halo)
    spans = knots.withColumn("_span", F.floor(F.col("_bin") / COUNTED))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    counts = spans.groupBy(*keys, "_span").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys)))
    at = F.row_number().over(Window.partitionBy(*keys, "_span").orderBy("_bin")) - 1
    rows = spans.withColumn("_in", at).join(counts.drop("_n"), [*keys, "_span"]).withColumn("_at", F.col("_in") + F.col("_before"))
    blk, place = F.floor(F.col("_at") / size), F.col("_at") % size
    near = F.array(blk, F.when((place < halo) & (blk > 0), blk - 1), F.when((place >= size - halo) & ((blk + 1) * size < F.col("_all")), blk + 1))
    rows = rows.withColumn("_home", blk).withColumn("_blk", F.explode(F.array_compact(near)))
    rows = rows.select(*knots.columns, "_at", "_all", "_blk", (F.col("_blk") == F.col("_home")).alias("_own"))
    return rows.repartition(int(knots.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "_blk")


def by_blocks(parts: DataFrame, keys: list[str], work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """Rows that ``work`` makes of some blocks at a time, sorted by ``_bin``, and of each one's first row.

    ``parts`` are dealt by block already.
    """
    group = [*keys, "_blk"]

    def joined(batches: list[pd.DataFrame]) -> tuple[pd.DataFrame, np.ndarray]:
        rows = pd.concat(batches, ignore_index=True)
        before = rows[group].shift()
        changed = ((rows[group] != before) & ~(rows[group].isna() & before.isna())).any(axis=1).to_numpy()
        return rows, np.append(0, np.flatnonzero(changed[1:]) + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) >= TOGETHER:
                rows, starts = joined(kept)
                kept = [rows.iloc[starts[-1]:]]  # the last block may go on in the next batch
                if len(starts) > 1:
                    yield work(rows.iloc[:starts[-1]], starts[:-1])
        if any(map(len, kept)):
            yield work(*joined(kept))

    return parts.sortWithinPartitions(*group, "_bin").mapInPandas(run, schema)


def _weight_for(sums: Column, target: Column, degree: int) -> Column:
    """The weight at which a series' squared distances reach ``target``, between those tried."""
    tried = F.array(*[F.lit(math.log(w)) for w in tried_weights(degree)])
    below = F.size(F.filter(sums, lambda x: x <= target))
    log = lambda c: F.log(F.greatest(c, F.lit(1e-300)))
    low, high = log(F.get(sums, below - 1)), log(F.get(sums, below))
    part = F.coalesce(F.try_divide(log(target) - low, high - low), F.lit(0.0))
    between = F.get(tried, below - 1) + part * (F.get(tried, below) - F.get(tried, below - 1))
    return F.exp(F.when(below == 0, tried[0]).when(below == WEIGHTS, tried[WEIGHTS - 1]).otherwise(between))


def with_weights(parts: DataFrame, keys: list[str], degree: int, smoothing: float | None, series: DataFrame | None = None) -> DataFrame:
    """``parts`` (blocks of knots) with the smoothing weight of their series, as ``_weight``.

    They also get the columns of ``series``, which has one row for each. All this is joined by
    block, so that the knots stay where they were dealt to.
    """
    group = [*keys, "_blk"]
    schema = T.StructType([*[parts.schema[k] for k in [*group, "_all"]], *[T.StructField(f"_r{i}", T.DoubleType()) for i in range(WEIGHTS)]])

    def distances(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        x, y, own = rows["_bin"].to_numpy(float), rows["_mean"].to_numpy(float), rows["_own"].to_numpy(bool)
        found, fits = np.zeros((len(starts), WEIGHTS)), {}
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(rows)], strict=True)):
            if b - a > degree + 1:
                fits[i] = Fit(x[a:b] - x[a], y[a:b], degree), own[a:b]
        if fits:
            solutions = coefficients([f for f, _ in fits.values()], [tried_weights(degree)] * len(fits))
            for (i, (fit, counted)), c in zip(fits.items(), solutions, strict=True):
                found[i] = fit.distances(tried_weights(degree), counted, c)
        first = rows[[*group, "_all"]].iloc[starts].reset_index(drop=True)
        return pd.concat([first, pd.DataFrame(found, columns=schema.names[-WEIGHTS:])], axis=1)

    sums = by_blocks(parts, keys, distances, schema).groupBy(*keys).agg(
        F.array(*[F.sum(f"_r{i}") for i in range(WEIGHTS)]).alias("_sums"), F.max("_all").alias("_all"), F.max("_blk").alias("_last"))
    target = F.col("_all").cast("double") if smoothing is None else F.lit(float(smoothing))
    found = sums.select(*keys, "_last", _weight_for(F.col("_sums"), target, degree).alias("_weight"))
    found = found if series is None else found.join(series, keys)
    return parts.join(found.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), "_last"))).drop("_last"), group)


def fill_with_spline(binned: DataFrame, keys: list[str], degree: int, smooth: bool = False, smoothing: float | None = None,
                     size: int | None = None) -> DataFrame:
    """Dense grid (keys, _bin, _mean, value) of ``binned`` (keys, _bin, _mean), gaps filled by a spline.

    Bins with a mean keep it. ``smooth`` fits a smoothing spline, which also continues beyond the
    last mean; otherwise trailing bins stay null, as leading ones do. So do all gaps of a series
    with ``degree`` or fewer means.
    """
    if not 1 <= degree <= 5:
        raise ValueError(f"splines have a degree from 1 to 5, not {degree}")
    keys = [*keys, *(["_origin"] if "_origin" in binned.columns else [])]
    known = F.when(F.col("_mean").isNotNull(), F.col("_bin"))
    ends = binned.groupBy(*keys).agg(F.min("_bin").alias("_gmin"), F.max("_bin").alias("_gmax"), F.min(known).alias("_first"), F.max(known).alias("_last"))
    knots = binned.where("_mean is not null").select(*keys, "_bin", "_mean")
    parts = blocks(knots, keys, SMOOTHING_HALO if smooth else INTERPOLATING_HALO, size)
    parts = with_weights(parts, keys, degree, smoothing, ends.select(*keys, "_gmax")) if smooth else parts.withColumn("_weight", F.lit(0.0))
    schema = T.StructType([*[parts.schema[k] for k in keys], *[T.StructField(c, t) for c, t in (("_bin", T.LongType()), ("_mean", T.DoubleType()), ("value", T.DoubleType()))]])

    def solve(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        """Each knot of the blocks with its mean, and the empty bins after it with their values."""
        bins, y, weight = rows["_bin"].to_numpy(np.int64), rows["_mean"].to_numpy(float), rows["_weight"].to_numpy(float)
        ends = np.append(starts[1:], len(rows))
        after = np.append(bins[1:], 0)
        after[ends - 1] = bins[ends - 1] + 1
        if smooth:
            last = ends[(rows["_at"] == rows["_all"] - 1).to_numpy()[ends - 1]] - 1
            after[last] = rows["_gmax"].to_numpy(np.int64)[last] + 1
        n = np.where(rows["_own"], after - bins, 0)
        until = np.append(0, np.cumsum(n))
        knot = np.repeat(np.arange(len(rows)), n)
        place = np.arange(len(knot)) - until[knot]
        at, mean = bins[knot] + place, np.where(place == 0, y[knot], np.nan)
        value, fits = mean.copy(), []
        for a, b in zip(starts, ends, strict=True):
            gap = until[a] + np.flatnonzero(place[until[a]:until[b]])
            if b - a > degree and len(gap):
                fits.append((Fit((bins[a:b] - bins[a]).astype(float), y[a:b], degree), weight[a] if b - a > degree + 1 else 0.0, gap, bins[a]))
        if fits:
            solutions = coefficients([f[0] for f in fits], [[f[1]] for f in fits])
            for (fit, _, gap, start), c in zip(fits, solutions, strict=True):
                value[gap] = fit.values((at[gap] - start).astype(float), solution=c)
        return rows[keys].iloc[knot].reset_index(drop=True).assign(_bin=at, _mean=mean, value=value)

    inner = by_blocks(parts, keys, solve, schema).select(*keys, "_bin", nan_to_null("_mean").alias("_mean"), nan_to_null("value").alias("value"))
    empty = ends.select(*keys, F.explode(F.array(
        F.struct(F.col("_gmin").alias("a"), F.coalesce(F.col("_first") - 1, "_gmax").alias("b")),
        F.struct((F.lit(None) if smooth else F.col("_last") + 1).cast("long").alias("a"), F.col("_gmax").alias("b")))).alias("_r"))
    empty = explode_int_range(empty.select(*keys, "_r.a", "_r.b").where("a <= b"), "a", "b", "_i")
    null = F.lit(None).cast("double")
    return inner.unionByName(empty.select(*keys, F.col("_i").alias("_bin"), null.alias("_mean"), null.alias("value")))
