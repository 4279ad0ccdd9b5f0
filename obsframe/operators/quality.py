"""Data-quality jobs over the loaded readings.

Readings arrive more than once: exact repeats (the same row delivered twice)
and corrections (same station and day, other values, later ``loaded_at``).
The station id ``99999999999`` stands for many unknown stations, so its rows
are never merged by (station, day); only their exact repeats are dropped.

Skew: the unknown station may hold a large share of all rows. It is never a
shuffle key here - exact-repeat removal hashes whole rows, and the merge by
(station, day) only sees known stations, whose keys hold a handful of
versions each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.functions.codes import load_codes, without_code
from obsframe.functions.parse import (
    MEASURES,
    READING_COLUMNS,
    UNKNOWN_STATION,
    measure_value,
    observation_date,
    unreadable_text,
)
from obsframe.operators.summary import restrict_to_listed
from obsframe.sources.scratch import stored


#: Digests of repeated rows that are sent to every executor, 8 bytes each; with more, all rows are exchanged.
MOST_SENT = 8_000_000


def split_repeated(df: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``digest`` (a long) occurs once, and all others.

    Only the digests are exchanged; the rows stay where they are. With more
    than ``MOST_SENT`` repeated digests all rows count as others.
    """
    repeated = df.select(digest.alias("_digest")).groupBy("_digest").count().where(F.col("count") > 1).select("_digest")
    repeated = stored(repeated, "repeated-rows")
    if repeated.count() > MOST_SENT:
        return df.where(F.lit(False)), df
    marked = df.withColumn("_digest", digest)
    return tuple(marked.join(F.broadcast(repeated), "_digest", how).drop("_digest") for how in ("left_anti", "left_semi"))


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, NULLs equal to NULLs).

    Only digests of 8 bytes are exchanged for all rows. A row whose digest
    occurs once has no repeat and stays where it is; the others are exchanged
    and compared whole, so different rows with one digest are both kept.
    """
    single, several = split_repeated(df, F.xxhash64(*df.columns))
    return single.unionByName(several.dropDuplicates())


def _is_merge_key(date_col: str) -> Column:
    return (F.coalesce(F.col("station"), F.lit(UNKNOWN_STATION)) != UNKNOWN_STATION) & F.col(date_col).isNotNull()


def latest_per_station_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Merge deliveries into the current rows per (station, day).

    ``df`` holds readings plus their parsed date. Rows without a date and rows
    of the unknown station are kept, exact repeats once. For every other
    (station, day) only the row or rows with the latest ``loaded_at`` are
    kept, exact repeats once. The result does not depend on arrival order
    and merging it again changes nothing.

    The (station, day) window and the following repeat removal share one
    hash partitioning, so the merge costs a single shuffle of the keyed rows.
    """
    key = _is_merge_key(date_col)
    keyed = df.where(key)
    latest = F.max("loaded_at").over(Window.partitionBy("station", date_col))
    merged = keyed.withColumn("_latest", latest).where(F.col("loaded_at") == F.col("_latest")).drop("_latest")
    unmerged = df.where(~key)
    return merged.dropDuplicates().unionByName(unmerged.dropDuplicates())


def merge_station_days(df: DataFrame, date_col: str = "date") -> DataFrame:
    """The rows of :func:`latest_per_station_day`, for tables in which few station-days have several rows.

    A row that is alone in its station-day is current as it is. Only the
    others are exchanged and compared.
    """
    key = _is_merge_key(date_col)
    # Exact repeats of rows that are not merged agree in their loading time too.
    digest = F.when(key, F.xxhash64("station", date_col)).otherwise(F.xxhash64("station", date_col, "loaded_at"))
    single, several = split_repeated(df, digest)
    return single.where(~key | F.col("loaded_at").isNotNull()).unionByName(latest_per_station_day(several, date_col))


def classify_readings(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``reason`` and ``bad_columns`` to each reading.

    ``reason`` is ``bad_date`` when the date is not a real ISO day, else
    ``bad_number`` when some measure text is present but not a number (NaN
    included), else NULL for a clean row. ``bad_columns`` lists the
    unreadable measures in table order, comma-separated, empty when none.
    """
    bad_columns = F.concat_ws(",", *[F.when(unreadable_text(m), F.lit(m)) for m in measures])
    reason = F.when(observation_date("obs_date").isNull(), F.lit("bad_date")).when(
        F.col("bad_columns") != "", F.lit("bad_number")
    )
    return df.withColumn("bad_columns", bad_columns).withColumn("reason", reason).select(
        *df.columns, "reason", "bad_columns"
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """The bad rows of :func:`classify_readings`."""
    return classified.where(F.col("reason").isNotNull())


def clean(classified: DataFrame) -> DataFrame:
    """The clean rows of :func:`classify_readings`, without the added columns."""
    return classified.where(F.col("reason").isNull()).drop("reason", "bad_columns")


# Classes of a measure's text, in output order.
MISSING_CLASSES = ("nulls", "empties", "codes", "numbers", "junks")


def missing_profile(
    df: DataFrame,
    codes: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """How each measure's readings are missing, per group: ``measure, *keys, rows, nulls, ...``.

    Each text falls in one class: NULL; empty after trimming; the measure's
    no-reading code (compared as a number); another decimal number; junk
    (anything else, NaN included). The five classes add up to ``rows``. The
    class of every measure is computed per row, then the (measure, class)
    pairs are unpivoted inside the task and counted in one pass.
    """
    table = load_codes(codes)
    classes = []
    for m in measures:
        t = F.trim(F.col(m))
        num = measure_value(m)
        code = table.get(m)
        is_code = (num == F.lit(code)) if code is not None else F.lit(False)
        cls = (
            F.when(F.col(m).isNull(), F.lit(0))
            .when(t == "", F.lit(1))
            .when(num.isNull(), F.lit(4))
            .when(is_code, F.lit(2))
            .otherwise(F.lit(3))
        )
        classes.append(F.struct(F.lit(m).alias("measure"), cls.alias("cls")))
    long = df.select(*keys, F.inline(F.array(*classes)))
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(F.col("cls") == k, 1)).alias(name) for k, name in enumerate(MISSING_CLASSES)
    ]
    profile = long.groupBy("measure", *keys).agg(*aggs)
    return restrict_to_listed(profile, codes).select("measure", *keys, "rows", *MISSING_CLASSES)


def delay_days(date: Column, loaded_at: Column) -> Column:
    """Days from the observation day's midnight to ``loaded_at``, without time zones."""
    return F.timestamp_diff("MICROSECOND", date.cast("timestamp_ntz"), loaded_at.cast("timestamp_ntz")) / 86_400_000_000.0


def late_arrivals(df: DataFrame, date_col: str = "date", late_after_days: float = 3.0) -> DataFrame:
    """Per year of dated readings: ``rows``, ``late_rows`` (delay above the limit) and ``max_delay_days``."""
    delay = delay_days(F.col(date_col), F.col("loaded_at"))
    return (
        df.where(F.col(date_col).isNotNull())
        .select(F.year(date_col).alias("year"), delay.alias("delay"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def correction_log(df: DataFrame, date_col: str = "date", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Station-days delivered in more than one version, and which measures changed.

    Versions are the distinct rows of a (station, day) of a known station.
    ``changed_columns`` lists, in table order, the measures whose text
    differs between a row with the earliest and one with the latest
    ``loaded_at``: among those rows the text takes more than one value (NULL
    counting as a value).

    One shuffle on (station, day): the window, the repeat removal and the
    final aggregate all reuse that partitioning.
    """
    keyed = df.where(_is_merge_key(date_col))
    w = Window.partitionBy("station", date_col)
    marked = (
        keyed.withColumn("_first", F.min("loaded_at").over(w))
        .withColumn("_last", F.max("loaded_at").over(w))
        .dropDuplicates()
    )
    ends = (F.col("loaded_at") == F.col("_first")) | (F.col("loaded_at") == F.col("_last"))
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    ]
    for m in measures:
        at_ends = F.when(ends, F.col(m))
        aggs += [
            F.min(at_ends).alias(f"{m}__lo"),
            F.max(at_ends).alias(f"{m}__hi"),
            F.count(at_ends).alias(f"{m}__present"),
            F.count(F.when(ends, 1)).alias(f"{m}__rows"),
        ]
    per_day = marked.groupBy("station", F.col(date_col).alias("date")).agg(*aggs).where(F.col("versions") >= 2)
    changed = [
        F.when(
            (F.col(f"{m}__lo") != F.col(f"{m}__hi"))
            | ((F.col(f"{m}__present") > 0) & (F.col(f"{m}__present") < F.col(f"{m}__rows"))),
            F.lit(m),
        )
        for m in measures
    ]
    return per_day.select(
        "station",
        "date",
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        F.concat_ws(",", *changed).alias("changed_columns"),
    )


def clean_observations(
    readings: DataFrame,
    codes: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """The typed, merged observation table: one current row per station-day, codes removed.

    Undated rows are dropped. Returns ``station, date, year, loaded_at`` and
    the measures as doubles.
    """
    dated = readings.select(*READING_COLUMNS).withColumn("date", observation_date("obs_date")).where(
        F.col("date").isNotNull()
    )
    kept = latest_per_station_day(dated)
    table = load_codes(codes)
    typed = [without_code(measure_value(m), table.get(m)).alias(m) for m in measures]
    return kept.select("station", "date", F.year("date").alias("year"), "loaded_at", *typed)
