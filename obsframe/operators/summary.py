"""Descriptive statistics and mean series.

A *grain* names how readings are grouped in time:

* ``all`` - one group;
* ``year`` - calendar year;
* ``year_month`` - calendar year and month (chronological months);
* ``month_of_year`` - month 1-12 with all years pooled (a seasonal profile;
  each reading weighs the same, it is not a mean of monthly means).

Rows whose time is NULL form their own group with NULL keys; grouped results
are ordered by their keys, NULL first. All statistics of one query run in one
aggregate, so the input is scanned once and the shuffle carries only partial
aggregation buffers. Several measures are unpivoted inside the scan's tasks
and aggregated by ``measure``, still in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.stats import STAT_NAMES, describe_aggs

GRAINS = ("all", "year", "year_month", "month_of_year")

# Output key columns of each grain.
GRAIN_KEYS = {"all": (), "year": ("year",), "year_month": ("year", "month"), "month_of_year": ("month",)}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grain_keys(time: str | Column | None, grain: str) -> list[Column]:
    """Grouping expressions of a grain over a date or timestamp column."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    if grain == "all":
        return []
    if time is None:
        raise ValueError(f"grain {grain!r} needs a time column")
    t = _col(time)
    if grain == "year":
        return [F.year(t).alias("year")]
    if grain == "year_month":
        return [F.year(t).alias("year"), F.month(t).alias("month")]
    return [F.month(t).alias("month")]


def _grouped(df: DataFrame, time: str | Column | None, grain: str, aggs: list[Column]) -> DataFrame:
    keys = grain_keys(time, grain)
    if not keys:
        return df.agg(*aggs)
    names = GRAIN_KEYS[grain]
    return df.groupBy(*keys).agg(*aggs).orderBy(*[F.col(n).asc_nulls_first() for n in names])


def describe(df: DataFrame, value: str | Column, time: str | Column | None = None, grain: str = "all") -> DataFrame:
    """Count, mean, min, max, skewness, kurtosis and sample stddev of ``value`` per grain.

    ``all`` always returns exactly one row, also for empty input.
    """
    return _grouped(df, time, grain, describe_aggs(value))


def mean_series(df: DataFrame, value: str | Column, time: str | Column, grain: str) -> DataFrame:
    """Mean of ``value`` per ``year`` (trend) or ``month_of_year`` (seasonal profile)."""
    if grain not in ("year", "month_of_year", "year_month"):
        raise ValueError(f"mean series need a year, year_month or month_of_year grain, not {grain!r}")
    return _grouped(df, time, grain, [F.avg(_col(value)).alias("mean")])


def column_mean(df: DataFrame, value: str | Column) -> DataFrame:
    """One row: the mean of the non-NULL values."""
    return df.agg(F.avg(_col(value)).alias("mean"))


def column_stddev(df: DataFrame, value: str | Column) -> DataFrame:
    """One row: the sample standard deviation (divisor n - 1), NULL below two values."""
    return df.agg(F.stddev_samp(_col(value)).alias("stddev"))


def column_range(df: DataFrame, value: str | Column) -> DataFrame:
    """One row: numeric minimum and maximum of the non-NULL values."""
    v = _col(value)
    return df.agg(F.min(v).alias("min"), F.max(v).alias("max"))


def unpivot_measures(wide: DataFrame, keys: Sequence[str], measures: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn columns ``<measure>__<field>`` into rows ``(measure, *keys, *fields)``."""
    structs = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{f}").alias(f) for f in fields])
        for m in measures
    ]
    return wide.select(*keys, F.inline(F.array(*structs))).select("measure", *keys, *fields)


def measures_long(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, measure): ``*keys, measure, v``.

    The rows are generated inside each task and go straight into a partial
    aggregate, so the unpivot never reaches the shuffle; grouping by
    ``measure`` keeps one small set of aggregates per row instead of one set
    per measure, which is cheaper to generate code for and to run.
    """
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]
    return df.select(*keys, F.inline(F.array(*pairs)))


def restrict_to_listed(long: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Keep the measures listed in the code table (one row per measure column, so it is broadcast)."""
    if codes is None:
        return long
    return long.join(F.broadcast(codes.select("measure").distinct()), "measure", "left_semi")


def describe_measures(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    codes: DataFrame | None = None,
) -> DataFrame:
    """Descriptive statistics of several typed measure columns per group, one row per (measure, group).

    ``keys`` are grouping columns of ``df``. A measure without values in a
    group still gets its row, with ``count`` 0.
    """
    long = measures_long(df, measures, keys)
    stats = long.groupBy("measure", *keys).agg(*describe_aggs("v"))
    return restrict_to_listed(stats, codes).select("measure", *keys, *STAT_NAMES)


def mean_measures(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    codes: DataFrame | None = None,
) -> DataFrame:
    """Value count and mean of several measures per group, one row per (measure, group)."""
    long = measures_long(df, measures, keys)
    means = long.groupBy("measure", *keys).agg(F.count("v").alias("values"), F.avg("v").alias("mean"))
    return restrict_to_listed(means, codes).select("measure", *keys, "values", "mean")


def range_measures(df: DataFrame, measures: Sequence[str], codes: DataFrame | None = None) -> DataFrame:
    """Non-NULL count, minimum and maximum of several measures, one row per measure."""
    long = measures_long(df, measures)
    ranges = long.groupBy("measure").agg(F.count("v").alias("values"), F.min("v").alias("min"), F.max("v").alias("max"))
    if codes is not None:  # a row for every listed measure, also without readings
        ranges = codes.select("measure").distinct().join(ranges, "measure", "left").fillna(0, ["values"])
    return ranges.select("measure", "values", "min", "max")


def monthly_anomaly(df: DataFrame, value: str | Column, time: str | Column) -> DataFrame:
    """Each (year, month) mean next to that month's mean over all years, and their difference.

    The pooled month mean is rebuilt from the per-(year, month) sums and
    counts, so the readings are aggregated only once.
    """
    v = _col(value)
    t = _col(time)
    ym = (
        df.where(t.isNotNull() & v.isNotNull())
        .groupBy(F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(F.sum(v).alias("s"), F.count(v).alias("n"), F.avg(v).alias("mean"))
    )
    month = ym.groupBy("month").agg((F.sum("s") / F.sum("n")).alias("month_mean"))
    return (
        ym.join(F.broadcast(month), "month")
        .select("year", "month", "mean", "month_mean", (F.col("mean") - F.col("month_mean")).alias("anomaly"))
        .orderBy("year", "month")
    )
