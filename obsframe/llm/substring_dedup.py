"""Passages that repeat across documents, found by sliding runs of spans.

A span is a sentence; longer sentences, and text without sentence ends, are
split where their own words say so, so that copies are split alike whatever
stands around them. For every span, the shortest long enough runs of spans that
start and that end with it are hashed, and the hashes are joined over the whole
corpus. The first place of a repeated run stays; spans that any later place
covers are cut out. A repeated passage of 50 words always holds whole runs, and
all of its whole spans are in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import LOWER, columns, mixed, powers, record_batch, slices, texts_of, word_hashes
from obsframe.sources.scratch import stored

#: A run has at least so many spans and words.
LEAST_SPANS, LEAST_WORDS = 2, 20
#: No span is longer. Two cut spans and a run then fit in any 50 words.
MOST_WORDS = 15

_FACTOR = 0x9E3779B97F4A7C15
_PLACES = np.uint64(0xFFFFFFFF)


def _span_starts(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """The first word of every span: sentence starts, and the least word of each ``MOST_WORDS`` in a row without one."""
    chosen = sentence.copy()
    if len(hashes) >= MOST_WORDS:
        rank = np.where(sentence, np.uint64(0), np.maximum(hashes >> np.uint64(32), np.uint64(1)))
        # Of equal words the last counts, so that the choice depends on nothing outside the words in a row.
        least, width = rank << np.uint64(32) | (_PLACES - np.arange(len(hashes), dtype=np.uint64)), 1
        while width < MOST_WORDS:
            step = min(width, MOST_WORDS - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        chosen[(_PLACES - (least & _PLACES)).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def span_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Span bounds in bytes (one more than spans), and the first span, end and hash of every run, by place.

    Case of A-Z and the kind and number of spaces between words make no
    difference to a hash.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.frombuffer(text.translate(LOWER), np.uint8) != 0x20, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.array([0, len(text)]), *(np.empty(0, np.int64),) * 2, np.empty(0, np.uint64)
    words, _ = word_hashes([text])
    breaks = np.searchsorted(np.flatnonzero((codes == 0x0A) | (codes == 0x0D)), starts)
    sentence = np.concatenate(([True], np.isin(codes[ends[:-1] - 1], list(b".!?")) | (np.diff(breaks) > 0)))
    firsts = _span_starts(words, sentence)
    n, so_far = len(firsts), np.append(firsts, len(words))
    spans = np.arange(n + 1)
    to = np.maximum(np.searchsorted(so_far, so_far + LEAST_WORDS), spans + LEAST_SPANS)
    since = np.minimum(np.searchsorted(so_far, so_far - LEAST_WORDS, "right") - 1, spans - LEAST_SPANS)
    runs = np.concatenate((spans[to <= n] * (n + 1) + to[to <= n], since[since >= 0] * (n + 1) + spans[since >= 0]))
    a, b = np.divmod(np.unique(runs), n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_FACTOR, len(words)), dtype=np.uint64)))
    back = powers(pow(_FACTOR, -1, 1 << 64), len(words))
    hashes = mixed((sums[so_far[b]] - sums[so_far[a]]) * back[so_far[a]] + (so_far[b] - so_far[a]).astype(np.uint64))
    return np.concatenate(([0], starts[firsts[1:]], [len(text)])), a, b, hashes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("run", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32())])
    for batch in slices(batches):
        ids = batch.column(batch.schema.get_field_index("doc_id")).to_numpy(zero_copy_only=False)
        runs = [span_runs(text or b"")[3] for text in texts_of(batch)]
        yield record_batch(
            schema,
            run=np.concatenate(runs).view(np.int64),
            doc_id=np.repeat(ids, list(map(len, runs))),
            place=np.concatenate([np.arange(len(r), dtype=np.int32) for r in runs]),
        )


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, removed``: each document without the passages that stand elsewhere before.

    ``removed`` lists the cut ranges of the original text as ``(start, end)`` in
    code points. The first place of a passage is that in the smallest id, then
    the earliest in the text. Texts without a repeated passage come back as
    they were; NULL stays NULL. Ids must be integers; rows without one are
    passed on whole, rows repeating one are treated alike.
    """
    source = columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    runs = stored(
        source.filter("doc_id IS NOT NULL").mapInArrow(_runs, "run long, doc_id long, place int"), "span-runs"
    )
    # Most runs stand once: only hashes are counted for them. What a join reads is stored before, so that it reads
    # plain tables and Spark can split a passage that very many texts share.
    repeated = stored(runs.groupBy("run").count().filter("count > 1").select("run"), "repeated-runs")
    places = stored(runs.join(repeated, "run"), "repeated-places")
    firsts = stored(places.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first")), "first-places")
    later = (
        places.join(firsts, "run")
        .filter(F.struct("doc_id", "place") != F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "run")).alias("later"))
        .withColumnRenamed("doc_id", "_id")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("removed", ranges)])
        for batch in slices(batches):
            texts, removed = [], []
            for body, found in zip(texts_of(batch), batch.column(batch.schema.get_field_index("later")).to_pylist()):
                parts = _covered(body, found) if found else []
                kept, at, spans, points = [], 0, [], 0
                for a, b in parts:
                    kept.append(body[at:a])
                    points += len(kept[-1].decode())
                    length = len(body[a:b].decode())
                    spans.append({"start": points, "end": points + length})
                    points, at = points + length, b
                texts.append(body if not parts else b"".join([*kept, body[at:]]))
                removed.append(spans)
            yield record_batch(
                schema,
                doc_id=batch.column(batch.schema.get_field_index("doc_id")),
                text=pa.array(texts, pa.binary()).cast(pa.string()),
                removed=removed,
            )

    result = T.StructType.fromDDL("doc_id long, text string, removed array<struct<start: int, end: int>>")
    return source.join(later, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "later").mapInArrow(cut, result)


def _covered(text: bytes | None, found: list[dict]) -> list[tuple[int, int]]:
    """Byte ranges of the spans that the runs in ``found`` cover, joined where they touch."""
    bounds, firsts, ends, hashes = span_runs(text or b"")
    covered = np.zeros(len(bounds) + 1, np.int64)
    for f in found:
        at = f["place"]
        if at < len(hashes) and int(hashes[at]) == f["run"] % (1 << 64):
            covered[firsts[at]] += 1
            covered[ends[at]] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    return [(int(bounds[a]), int(bounds[b])) for a, b in zip(edges[0::2], edges[1::2])]
