"""Distributions: equal-width histograms, x-y density grids and quantiles.

Histograms bin values into ``B`` equal-width bins from the minimum ``lo`` to
the maximum ``hi``: with ``w = (hi - lo) / B`` bin ``k`` holds
``lo + k*w <= v < lo + (k+1)*w`` and the last bin also ``v = hi``; a value on
an edge goes to the upper bin. A constant column spans ``lo - 0.5`` to
``hi + 0.5``. NULLs are ignored; without values there are no rows.

Bounds are computed first by a partial aggregate. For one global histogram
they travel as a scalar subquery; for histograms per group they are joined
back as a broadcast table with one row per group. Each row then gets its bin
index from arithmetic alone and the counts are a second partial aggregate, so
no raw value is shuffled or sorted and the output size does not grow with the
input.

Quantiles are exact: values are first collapsed to ``(value, count)`` per
group, then range-partitioned running counts locate the two ranks around each
requested position, so no task orders a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.sources.scratch import stored

DEFAULT_BINS = 50


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Histogram range: ``lo``..``hi``, widened by 0.5 on each side when they are equal."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin ``0..bins-1`` of ``v`` in the (already widened) range ``lo``..``hi``.

    The floor of the scaled offset can land one bin off at an edge because of
    rounding; it is corrected against the exact edges ``lo + k*w``.
    """
    w = (hi - lo) / bins
    k0 = F.least(F.floor((v - lo) / (hi - lo) * bins).cast("int"), F.lit(bins - 1))
    k1 = F.when(v < lo + k0 * w, k0 - 1).otherwise(k0)
    return F.when((k1 < bins - 1) & (v >= lo + (k1 + 1) * w), k1 + 1).otherwise(k1)


def _range_struct(lo: Column, hi: Column, bins: int, prefix: str = "") -> list[Column]:
    """Widened bounds and bin width as named fields, computed once inside a one-row aggregate."""
    wlo, whi = widened(lo, hi)
    return [wlo.alias(prefix + "lo"), whi.alias(prefix + "hi"), ((whi - wlo) / bins).alias(prefix + "w")]


def histogram(df: DataFrame, value: str | Column, bins: int = DEFAULT_BINS) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins: ``bin, lower, upper, count``, all bins, by ``bin``."""
    vals = df.select(_col(value).alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.struct(*_range_struct(F.min("v"), F.max("v"), bins))).scalar()
    # Selected once as a column, so that the plan holds the subquery once and not at every use of a bound.
    counts = (
        vals.select("v", bounds.alias("b"))
        .groupBy(bin_index(F.col("v"), F.col("b.lo"), F.col("b.hi"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    every_bin = (
        df.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"), bounds.alias("b"))
        .where(F.col("b.lo").isNotNull())
    )
    return (
        every_bin.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("b.lo") + F.col("bin") * F.col("b.w")).alias("lower"),
            (F.col("b.lo") + (F.col("bin") + 1) * F.col("b.w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def histogram_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    bins: int = DEFAULT_BINS,
    broadcast_bounds: bool = False,
) -> DataFrame:
    """A histogram per group, bounds per group: ``*keys, bin, lower, upper, count``.

    Groups with NULL keys are ignored. ``bounds`` has one row per group; it is
    broadcast when ``broadcast_bounds`` (the caller knows the key domain is
    small, e.g. calendar years or measure names), else Spark plans the join.
    """
    keys = list(keys)
    present = F.col("v").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    vals = df.select(*keys, _col(value).alias("v")).where(present)
    lo0, hi0 = F.min("v"), F.max("v")
    bounds = vals.groupBy(*keys).agg(lo0.alias("lo0"), hi0.alias("hi0"))
    lo, hi = widened(F.col("lo0"), F.col("hi0"))
    bounds = bounds.select(*keys, lo.alias("lo"), hi.alias("hi"))
    side = F.broadcast(bounds) if broadcast_bounds else bounds
    counts = (
        vals.join(side, keys)
        .groupBy(*keys, bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = (F.col("hi") - F.col("lo")) / bins
    every_bin = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        every_bin.join(counts, keys + ["bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("lo") + F.col("bin") * w).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def scatter_grid(df: DataFrame, x: str | Column, y: str | Column, bins: int = DEFAULT_BINS) -> DataFrame:
    """The x-y point cloud of same-row pairs as a ``bins`` by ``bins`` density grid.

    Only rows where both values are present count; each axis is binned like
    :func:`histogram` over those pairs. One row per non-empty cell:
    ``x_bin, y_bin, x_center, y_center, count``.
    """
    pairs = df.select(_col(x).alias("x"), _col(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    bounds = pairs.agg(
        F.struct(*_range_struct(F.min("x"), F.max("x"), bins, "x"), *_range_struct(F.min("y"), F.max("y"), bins, "y"))
    ).scalar()

    def cell(axis: str) -> Column:
        return bin_index(F.col(axis), F.col(f"b.{axis}lo"), F.col(f"b.{axis}hi"), bins).alias(f"{axis}_bin")

    def center(axis: str) -> Column:
        lo, w, k = F.col(f"b.{axis}lo"), F.col(f"b.{axis}w"), F.col(f"{axis}_bin")
        return (((lo + k * w) + (lo + (k + 1) * w)) / 2).alias(f"{axis}_center")

    cells = pairs.select("x", "y", bounds.alias("b")).groupBy(cell("x"), cell("y")).agg(F.count(F.lit(1)).alias("count"))
    return cells.select("*", bounds.alias("b")).select("x_bin", "y_bin", center("x"), center("y"), "count")


def running_counts(vc: DataFrame, keys: Sequence[str], value: str = "v", count: str = "c") -> DataFrame:
    """Add ``first_rank``, ``last_rank`` (0-based ranks a value covers) and ``n`` to per-value counts.

    ``vc`` has one row per (group, distinct value) with the value's count.
    The running count is a prefix sum in (group, value) order computed
    without putting a whole group in one task: rows are range-partitioned on
    (group, value), each task sums its own slice, and a small table of slice
    totals (one row per slice and group touching it, so at most slices plus
    groups rows) gives every slice its offset. A group with very many distinct
    values is thus spread over many tasks. The slices are already partitioned
    by (slice, group) for the running sum, so joining the offsets back moves
    only the offsets table; Spark may broadcast it when it is small.
    """
    keys = list(keys)
    parts = max(vc.sparkSession.sparkContext.defaultParallelism, 1)
    # Stored once: ranges are sampled, so computing them a second time could cut the slices elsewhere.
    ranged = stored(vc.repartitionByRange(parts, *keys, value).withColumn("_slice", F.spark_partition_id()), "value-slices")
    totals = ranged.groupBy("_slice", *keys).agg(F.sum(count).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1) if keys else (
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = totals.select(
        "_slice",
        *keys,
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_total").over(whole).alias("n"),
    )
    within = Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_run", F.sum(count).over(within))
    cond = [local["_slice"] == offsets["_slice"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond).select(
        *[local[k] for k in keys],
        local[value],
        local[count],
        (offsets["_offset"] + local["_run"] - local[count]).alias("first_rank"),
        (offsets["_offset"] + local["_run"] - 1).alias("last_rank"),
        offsets["n"],
    )
    return joined


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    steps: int = 100,
) -> DataFrame:
    """Exact quantiles at ``p = i / steps`` for ``i = 0..steps``, per group of ``keys``.

    The p-quantile of ``n`` sorted values ``v0..v(n-1)`` interpolates
    linearly at position ``p * (n - 1)``. Positions are computed in integers
    (``i * (n - 1) / steps``), so there is no rounding in the rank.

    Plan: count each distinct value per group (a partial aggregate), take
    running counts over the distinct values (:func:`running_counts`), and let
    each distinct value emit only the requested ranks it covers, at most two
    per probability. Returns ``*keys, i, q`` for groups with values.
    """
    keys = list(keys)
    vc = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranked = running_counts(vc, keys)

    def lo_rank(i: Column) -> Column:
        return F.floor(i.cast("long") * (F.col("n") - 1) / steps)

    def hi_rank(i: Column) -> Column:
        return F.ceil(i.cast("long") * (F.col("n") - 1) / steps)

    def covers(r: Column) -> Column:
        return (r >= F.col("first_rank")) & (r <= F.col("last_rank"))

    hits = ranked.select(
        *keys,
        "v",
        "n",
        "first_rank",
        "last_rank",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(steps)), lambda i: covers(lo_rank(i)) | covers(hi_rank(i)))).alias("i"),
    )
    lo_r = lo_rank(F.col("i"))
    hi_r = hi_rank(F.col("i"))
    picked = hits.groupBy(*keys, "i").agg(
        F.max(F.when(covers(lo_r), F.col("v"))).alias("lo_v"),
        F.max(F.when(covers(hi_r), F.col("v"))).alias("hi_v"),
        F.max("n").alias("n"),
    )
    num = F.col("i").cast("long") * (F.col("n") - 1)
    frac = (num % steps) / F.lit(float(steps))
    q = F.when(frac == 0, F.col("lo_v")).otherwise(F.col("lo_v") + frac * (F.col("hi_v") - F.col("lo_v")))
    return picked.select(*keys, "i", q.alias("q"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, steps: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles at ``p = i / steps`` per group (rank error at most ``n / accuracy``): ``*keys, i, q``.

    One mergeable sketch per group, for very large groups where exact ranks
    are not needed.
    """
    keys = list(keys)
    probs = [i / steps for i in range(steps + 1)]
    qs = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("qs"))
    return qs.select(*keys, F.posexplode("qs").alias("i", "q"))


def quantile_pairs_by(
    df: DataFrame,
    keys: Sequence[str],
    x: str | Column,
    y: str | Column,
    steps: int = 100,
    approximate: bool = False,
) -> DataFrame:
    """Quantile-quantile curve: x and y each sorted on its own and paired by rank.

    One row per group present in ``df`` and ``p = 0, 1/steps, ..., 1``:
    ``*keys, p, x, y``; a column without values gives NULL. With
    ``approximate`` the quantiles come from ``percentile_approx`` sketches
    instead of exact ranks.
    """
    keys = list(keys)
    base = df.select(*keys, _col(x).alias("x"), _col(y).alias("y"))
    long = base.select(
        *keys,
        F.inline(F.array(
            F.struct(F.lit("x").alias("axis"), F.col("x").alias("v")),
            F.struct(F.lit("y").alias("axis"), F.col("y").alias("v")),
        )),
    )
    quantiles = approx_quantiles if approximate else exact_quantiles
    q = quantiles(long, keys + ["axis"], "v", steps)
    curve = q.groupBy(*keys, "i").agg(
        F.max(F.when(F.col("axis") == "x", F.col("q"))).alias("x"),
        F.max(F.when(F.col("axis") == "y", F.col("q"))).alias("y"),
    )
    if keys:
        grid = base.select(*keys).distinct()
    else:
        grid = df.sparkSession.range(1).select()
    grid = grid.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    return grid.join(curve, keys + ["i"], "left").select(
        *keys, (F.col("i") / F.lit(float(steps))).alias("p"), "x", "y"
    )


def approx_quartiles_by(df: DataFrame, keys: Sequence[str], value: str | Column, accuracy: int = 10000) -> DataFrame:
    """Exact value count and approximate quartiles per group (rank error at most ``n / accuracy``).

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group
    costs no more memory than a small one.
    """
    v = _col(value)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count(v).alias("values"), qs.alias("qs"))
        .where(F.col("values") >= 1)
        .select(*keys, "values", F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"))
    )


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str | Column, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ``value`` per group (HyperLogLog++, relative error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(_col(value), rsd).alias("distinct"))
