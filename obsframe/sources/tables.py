"""Access to the archive's Parquet tables.

An archive folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Reading is lazy: Spark prunes to the columns a
job uses and pushes its filters into the scan.

A scan runs one task per file split, and a Parquet row group cannot be
split. Text tables that are stored in very few row groups would be parsed by
few tasks however many cores there are. A session that works on such tables may
set ``spark.obsframe.scanPartitions`` to deal their rows out to that many tasks
first; without the setting a table is read as it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the archive folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out to as many tasks as the session's ``spark.obsframe.scanPartitions`` asks for, if it does."""
    partitions = df.sparkSession.conf.get("spark.obsframe.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, root: str, name: str, spread_small: bool = False) -> DataFrame:
    """The Parquet table ``name`` of the archive folder ``root``; with ``spread_small``, by :func:`spread`."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if spread_small else df
