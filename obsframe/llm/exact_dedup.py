"""Exact duplicates by merged counting quotient filters and a comparison of the bytes.

Texts are equal when they are identical after replacing each run of ASCII
white space by one space. Every partition counts its 64-bit fingerprints in a
counting quotient filter: the high bits (quotient) name a run, the low bits
(remainder) are kept sorted inside it with a count. Filters merge without loss
by merging the sorted remainders of equal quotients. Only texts whose merged
count is above one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.llm.text import columns, record_batch
from obsframe.sources.scratch import stored

QUOTIENT_BITS = 16
#: Tasks that the copies of one text are spread over.
SALTS = 32
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_FILTER_SCHEMA = pa.schema(
    [("part", pa.int32()), ("quotients", pa.binary()), ("run_ends", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())]
)


@dataclass
class QuotientFilter:
    """Fingerprint counts: occupied quotients with the end of their run of sorted remainders."""

    quotients: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """The filter of ``fingerprints``, each counted once or ``counts`` times."""
        distinct, place = np.unique(fingerprints, return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, place, 1 if counts is None else counts)
        quotients, sizes = np.unique(distinct >> _REMAINDER_BITS, return_counts=True)
        return cls(quotients, np.cumsum(sizes), distinct & ((np.uint64(1) << _REMAINDER_BITS) - np.uint64(1)), totals)

    def fingerprints(self) -> np.ndarray:
        """All distinct fingerprints, ascending: nothing is lost in the filter."""
        return (np.repeat(self.quotients, np.diff(self.run_ends, prepend=0)) << _REMAINDER_BITS) | self.remainders

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        filters = list(filters)
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def parts(self, n: int) -> Iterator[tuple[int, QuotientFilter]]:
        """The filter cut into at most ``n`` ranges of quotients, without the empty ones."""
        part = (self.quotients * np.uint64(n)) >> np.uint64(QUOTIENT_BITS)
        for p in np.unique(part):
            a, b = np.searchsorted(part, [p, p + np.uint64(1)])
            first = int(self.run_ends[a - 1]) if a else 0
            last = int(self.run_ends[b - 1])
            yield int(p), QuotientFilter(
                self.quotients[a:b], self.run_ends[a:b] - first, self.remainders[first:last], self.counts[first:last]
            )


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; NULL becomes empty."""
    plain = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.when(F.contains(plain, F.lit("  ")), F.regexp_replace(plain, " +", " ")).otherwise(plain)


def repeated_fingerprints(fingerprints: DataFrame, parts: int) -> DataFrame:
    """The values of the single long column that occur more than once, by merged quotient filters."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches if b.num_rows]
        if values:
            cut = list(QuotientFilter.of(np.concatenate(values)).parts(parts))
            yield record_batch(
                _FILTER_SCHEMA,
                part=[p for p, _ in cut],
                **{k: [getattr(f, k).tobytes() for _, f in cut] for k in ("quotients", "run_ends", "remainders", "counts")},
            )

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["quotients", "run_ends", "remainders", "counts"]).to_pylist()
        kinds = {"quotients": np.uint64, "run_ends": np.int64, "remainders": np.uint64, "counts": np.int64}
        whole = QuotientFilter.merged(QuotientFilter(*(np.frombuffer(r[k], t) for k, t in kinds.items())) for r in rows)
        return pa.table({"fingerprint": whole.fingerprints()[whole.counts > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(
        build, "part int, quotients binary, run_ends binary, remainders binary, counts binary"
    )
    return filters.groupBy("part").applyInArrow(merge, "fingerprint long")


def duplicate_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the documents of equal text, and
    ``kept`` tells whether this document is that one. NULL text counts as
    empty. Rows that repeat an id are counted each and share the id's fate; a
    NULL id is kept only if no equal text has an id. An empty table gives no
    rows. Other columns are ignored.
    """
    source = columns(docs, doc_id=doc_id, text=text).withColumn("body", single_spaced(F.col("text"))).drop("text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    digests = stored(
        source.select("doc_id", F.xxhash64("body").alias("fingerprint"), F.sha2("body", 256).alias("text_sha256")), "text-digests"
    )
    repeated = repeated_fingerprints(digests.select("fingerprint"), parts)
    # Grouping by the text itself compares the bytes. The copies of a text are spread over several tasks first.
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    groups = (
        source.withColumn("fingerprint", F.xxhash64("body"))
        .withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
        .join(salted, ["fingerprint", "salt"], "left_semi")
        .groupBy("fingerprint", "salt", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .groupBy("fingerprint", "body")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
