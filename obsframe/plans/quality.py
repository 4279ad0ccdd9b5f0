"""Data-quality jobs: repeats, corrections, quarantine, missing values, late arrivals, the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.parse import READING_COLUMNS, observation_date
from obsframe.operators import quality as q
from obsframe.plans.common import codes, output_folder, readings
from obsframe.sources.layout import read_by_year, with_year_field, write_by_year, write_partitioned


def dedup_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The daily readings with exact repeats removed."""
    return q.dedup_exact(readings(spark, root))


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).select(*READING_COLUMNS).withColumn("date", observation_date())


def merged_station_days(spark: SparkSession, root: str) -> DataFrame:
    """One current row per station and day (lazy, not stored)."""
    return q.latest_per_station_day(_dated(spark, root))


def upsert_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Merge deliveries and corrections into one current row per station-day, stored by year.

    The merged table is written with one folder per year, to a new folder each
    run, and returned as read back.
    """
    out = output_folder(spark, "upsert_station_days")
    merged = merged_station_days(spark, root)
    write_by_year(merged, out, F.col("date"))
    return read_by_year(spark, out, with_year_field(merged.schema)).select(*READING_COLUMNS, "date")


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Split readings into clean rows and a quarantine; returns the quarantine.

    Both parts are written in one pass as one table with a ``status`` folder
    each (``status=clean`` and ``status=quarantine``), so the input is read
    once and clean plus quarantined rows always equal the input.
    """
    out = output_folder(spark, "quarantine_bad_readings")
    classified = q.classify_readings(readings(spark, root).select(*READING_COLUMNS))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    split = classified.withColumn("status", status)
    write_partitioned(split, out, "status", gather=False)
    stored = spark.read.schema(split.schema).parquet(out)
    return stored.where(F.col("status") == "quarantine").select(*READING_COLUMNS, "reason", "bad_columns")


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per measure and year: how many readings are NULL, empty, a code, a number or junk."""
    r = readings(spark, root).withColumn("year", F.year(observation_date()))
    return q.missing_profile(r, codes(spark, root), ["year"])


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per year: readings, readings arriving more than three days after their day, longest delay."""
    return q.late_arrivals(readings(spark, root).withColumn("date", observation_date()))


def correction_log(spark: SparkSession, root: str) -> DataFrame:
    """Station-days delivered in several versions, with the measures that changed."""
    return q.correction_log(_dated(spark, root))


def clean_observations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The typed, merged observation table with codes removed, stored by year and read back."""
    out = output_folder(spark, "clean_observations_by_year")
    table = q.clean_observations(readings(spark, root), codes(spark, root))
    write_partitioned(table, out, "year")
    stored = read_by_year(spark, out, table.schema)
    return stored.select(*table.columns)
