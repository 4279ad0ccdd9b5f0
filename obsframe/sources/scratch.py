"""Working tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir`` of the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under :func:`shared_folder` and read back.

    Cuts the lineage: a lost executor costs a reread of files, not a rerun of
    the steps before, and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, limit: int) -> Iterator[None]:
    """Hand rows to Python in Arrow batches of about ``limit`` bytes while a table is stored.

    The JVM and the Python worker each hold whole batches, so long texts make
    them large. A limit that the session has set itself is kept.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name in spark.conf.getAll:
        yield
        return
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.unset(name)
