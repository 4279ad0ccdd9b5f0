"""Packing token sequences of fixed length by bulk-synchronous best fit.

Documents become pieces of at most ``capacity`` tokens. Pieces and the gaps of
open sequences are ranked by size. A superstep places all pieces of one length
at once, from the longest to the shortest: a successor sweep over the gaps
finds the smallest that are large enough, rank settles which piece takes which
gap, and the gaps shrink before the next step. Pieces of equal length are
interchangeable, so the sweep needs only how many there are of each length
(at most ``capacity`` numbers at any corpus size); the pieces themselves are
ranked, matched and numbered in parallel on the executors.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import LOWER, PIECE_BYTES, PLAIN_SPACES, columns, record_batch, slices, texts_of
from obsframe.sources.scratch import small_batches, stored

CAPACITY = 2048
#: Words whose token ids a task keeps at most.
CACHED_WORDS = 1 << 19
#: Texts that a task is given at once, in bytes; a longer text comes alone.
BATCH_BYTES = 4 * PIECE_BYTES
_PUNCTUATION = b".,!?:;%$&*#"


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer of a file; a Python worker reads it once for all its tasks."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _WordIds(dict):
    """Token ids (little-endian uint32 bytes) of words, found when first asked for."""

    def __init__(self, path: str) -> None:
        super().__init__({b"": b""})
        self.tokenizer = _tokenizer(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[b""] = b""
        core = word.rstrip(_PUNCTUATION)
        if core.isalpha() and core.islower():  # only a-z: nothing to normalise or split before the merges
            ids = [t.id for t in self.tokenizer.model.tokenize(core.decode())]
            found = np.array(ids, "<u4").tobytes() + (self[word[len(core) :]] if len(core) < len(word) else b"")
        elif core and len(core) < len(word) and core.decode().lower().isalpha():  # lower-casing can add marks that join what follows
            found = self[core] + self[word[len(core) :]]
        else:
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found


def word_ids(known: _WordIds, text: bytes) -> bytes:
    """Token ids of a text, put together from those of its words."""
    # Special tokens are told apart by their case.
    return b"".join(map(known.__getitem__, text.translate(PLAIN_SPACES if b"<|" in text else LOWER).split(b" ")))


def token_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents' tokens, cut into pieces: ``doc_id, piece, start, length, ids``.

    A document is its token ids followed by ``end_id``; only documents of more
    than ``capacity`` ids are cut, and only their last piece may be shorter.
    ``ids`` holds little-endian unsigned 32-bit ids. NULL and empty texts give
    one piece with the end id alone. ``tokenizer`` is the file of a tokenizer
    that lower-cases and drops white space, so that words do not depend on
    their neighbours; the default is ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names on every executor.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordIds(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in slices(batches, limit=PIECE_BYTES):
            rows: dict[str, list] = {name: [] for name in schema.names}
            for key, body in zip(batch.column(batch.schema.get_field_index("doc_id")).to_pylist(), texts_of(batch)):
                ids = word_ids(cache, body or b"") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for name, value in zip(schema.names, (key, n, at // 4, len(part) // 4, part)):
                        rows[name].append(value)
            yield record_batch(schema, **rows)

    source = columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_steps(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go; ``counts[s]`` is the number of pieces of length ``s``.

    Rows ``length, first_rank, each, sequence, offset``: from ``first_rank`` on,
    pieces of this length fill the sequences from ``sequence`` on, ``each`` of
    them side by side per sequence, starting at ``offset``.
    """
    steps = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), ascending
    opened = 0
    for size in range(capacity, 0, -1):
        rank, left = 0, int(counts[size])
        while left:
            at = bisect_left(gaps, (size, -1, 0))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // size))
                opened += n
            each = min(gap // size, left)
            filled = min(n, left // each)
            steps.append((size, rank, each, first, capacity - gap))
            rank, left = rank + filled * each, left - filled * each
            if gap > each * size:
                insort(gaps, (gap - each * size, first, filled))
            if filled < n:
                insort(gaps, (gap, first + filled, n - filled))
    return np.array(steps, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    Every row is placed; pieces lie in their sequence without gaps from offset
    0. Lengths must be 1 to ``capacity``, else an error is raised. Other
    columns are passed on, but for earlier ones of the two names. An empty
    table gives an empty one.
    """
    with small_batches(pieces.sparkSession, BATCH_BYTES):
        rows = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("_task", F.shiftright("_row", 33)).withColumn("_length", F.col(f"`{length}`").cast("long"))
    per_task = rows.groupBy("_task", "_length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in per_task.groupBy("_length").agg(F.sum("n")).limit(capacity + 2).collect():
        if size is None or not 1 <= size <= capacity:
            raise ValueError(f"a piece has length {size}, not 1 to {capacity}")
        counts[size] = n
    steps = best_fit_steps(counts, capacity)
    keys = steps[:, 0] * -(1 << 44) + steps[:, 1]  # ascending: lengths fall, ranks rise

    before = F.sum("n").over(Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("_task", "_length", F.coalesce(before, F.lit(0)).alias("_before"))
    in_task = F.row_number().over(Window.partitionBy("_task", "_length").orderBy("_row")) - 1
    ranked = rows.withColumn("_rank", in_task).join(starts, ["_task", "_length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("_length", "_rank"))
            _, first_rank, each, sequence, offset = steps[np.searchsorted(keys, size * -(1 << 44) + rank, "right") - 1].T
            nth = rank - first_rank
            kept = batch.drop_columns(["_task", "_length", "_before", "_rank", "_row"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence + nth // each), pa.array(offset + nth % each * size)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    given = [f for f in rows.schema if f.name not in ("_task", "_length", "_row")]
    schema = T.StructType([*given, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select(*[F.col(f"`{f.name}`") for f in given], "_task", "_length", "_before", "_rank", "_row").mapInArrow(place, schema)
