"""Helpers shared by the jobs: table access and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from obsframe.sources.scratch import shared_folder
from obsframe.sources.tables import read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The loaded daily readings (all text)."""
    return read_table(spark, root, "daily_readings", spread_small=True)


def codes(spark: SparkSession, root: str) -> DataFrame:
    """The no-reading code of each measure."""
    return read_table(spark, root, "measure_codes")


def output_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``.

    A run never sees rows of an earlier one, and readers of an earlier result
    keep theirs.
    """
    return f"{shared_folder(spark)}/obsframe/{job}/{uuid.uuid4().hex}"
