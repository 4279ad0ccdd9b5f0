"""Turn the documents of a corpus folder into packed training sequences.

``run(spark, root)`` takes ``<root>/documents.parquet`` through the stages in
order. Every stage reads what the one before it kept; all but the last return
the columns of ``documents``. Ids may be missing or repeated: whether a row is a
copy is decided for the row, not for its id. Rows without a text count as empty,
and NULL sources and languages are values like others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import exact_dedup, jobs, near_dedup, packing, toxicity
from obsframe.sources.scratch import stored


def _kept_rows(docs: DataFrame, decide: Callable[..., DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps; each row is known by a number of its own."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = decide(numbered, doc_id="_row").filter("kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scoring below the toxicity threshold; the model learns from the folder's labels."""
    scored = toxicity.with_toxicity(docs, jobs.toxicity_model(spark, docs, root), score="_toxicity")
    return scored.filter(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return _kept_rows(docs, exact_dedup.duplicate_texts)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _kept_rows(docs, near_dedup.near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which sources, languages and topics have flatter shares of the tokens."""
    return jobs.mixture(docs).filter("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of 2048: ``doc_id, piece, start, length, ids, sequence_id, offset``."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents under ``root``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
