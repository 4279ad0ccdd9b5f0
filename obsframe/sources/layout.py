"""Year-partitioned storage: one folder per year, written and read back.

Tables are written with ``partitionBy('year')`` so that a filter on ``year``
reads only that year's folder (partition pruning). Rows whose year is unknown
go to the single folder Spark uses for NULL partition values and read back
with a NULL year.

Rows of a year are gathered before they are written, so the number of files
follows the size of a year and not the number of tasks; adaptive execution
splits large years over several tasks and puts small ones together. Rewrites use dynamic partition
overwrite: the year folders being written are replaced and the others are
left alone, so running a job again never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.sources.settings import session_setting

#: Files that a task may hold open when it writes rows in the order in which they come.
OPEN_FILES = 8


def write_partitioned(
    df: DataFrame, root: str, column: str = "year", fmt: str = "parquet", gather: bool = True, **options: str
) -> None:
    """Write ``df`` under ``root`` with one folder per value of ``column``, replacing those folders.

    Folders of values that the new rows do not contain are left as they were.
    Without ``gather`` the rows are not shuffled and each task writes a file for
    every value it holds, which suits columns of few values. The files are open
    side by side, so the rows need no sorting, which would put whole tables on disk.
    """
    writer = (
        (df.hint("rebalance", F.col(column)) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(column)
        .format(fmt)
    )
    if gather:
        writer.save(root)
        return
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        writer.save(root)


def write_by_year(df: DataFrame, root: str, date: Column, fmt: str = "parquet") -> None:
    """Store ``df`` in one folder per year of ``date``; a NULL date goes to the unknown-year folder."""
    write_partitioned(df.withColumn("year", F.year(date)), root, "year", fmt)


def read_by_year(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_by_year`; ``year`` comes back as an int column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def with_year_field(schema: T.StructType) -> T.StructType:
    """``schema`` plus the partition column ``year int``."""
    return T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType(), True)])


def write_padded_csv_by_year(
    df: DataFrame,
    time: str,
    measures: Sequence[str],
    root: str,
    width: int = 15,
) -> None:
    """Write ``time`` and ``measures`` as headed text CSV, numbers left-padded with spaces, by year of ``time``.

    Numbers are written in their shortest exact text form, so reading them
    back gives the same doubles. Spark's CSV writer trims leading and
    trailing spaces by default; both are switched off to keep the padding.
    """
    cols = [F.col(time).cast("string").alias(time)] + [
        F.format_string(f"%{width}s", F.col(m).cast("string")).alias(m) for m in measures
    ]
    out = df.select(*cols, F.year(time).alias("year"))
    write_partitioned(
        out,
        root,
        "year",
        "csv",
        header="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )


def read_padded_csv_by_year(
    spark: SparkSession,
    root: str,
    time: str,
    measures: Sequence[str],
    time_type: str = "timestamp_ntz",
) -> DataFrame:
    """Read the folders of :func:`write_padded_csv_by_year` back and type the columns.

    Every file's header is checked against the expected names
    (``enforceSchema`` off), so a file with other or reordered columns fails
    the read instead of being bound by position; columns are then selected by
    name. Padded numbers are trimmed and read as doubles.
    """
    names = [time, *measures]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(with_year_field(schema))
        .csv(root)
    )
    return raw.select(
        F.col(time).try_cast(time_type).alias(time),
        *[F.trim(F.col(m)).try_cast("double").alias(m) for m in measures],
    )
