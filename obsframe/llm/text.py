"""Fast word access to whole texts inside Arrow tasks.

A word is a run of characters other than ASCII white space. Texts are handled
as UTF-8 bytes: every byte of a non-ASCII character is above 0x7F, so byte
tables can lower-case A-Z and split on white space without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes mapped to lower case, all ASCII white space (0x09-0x0D, 0x20) to a plain space.
LOWER = bytes(
    0x20 if 0x09 <= b <= 0x0D else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)
)
#: The same for white space only.
PLAIN_SPACES = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))
#: Texts are hashed in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _piece_hashes(piece: bytes) -> np.ndarray:
    """Hashes of the space-separated words of ``piece``, in order."""
    codes = np.frombuffer(piece, np.uint8)
    in_word = codes != 0x20
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    weighted = _BYTE_CODES[codes[in_word]] * powers(0x9E3779B97F4A7C15, int(lengths.max()))[place]
    return mixed(np.add.reduceat(weighted, firsts))


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at spaces into pieces of about ``PIECE_BYTES``."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = text.find(b" ", at + PIECE_BYTES)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


def word_hashes(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, in order, and the number of words of each text.

    A-Z count as lower case. NULL and empty texts have no words. Equal words
    have equal hashes in every task and run.
    """
    hashes, counts, short, size = [], [], [], 0

    def flush() -> None:
        nonlocal short, size
        if short:
            joined = b" ".join(short)
            h = _piece_hashes(joined)
            hashes.append(h)
            codes = np.frombuffer(joined, np.uint8)
            starts = np.flatnonzero((codes != 0x20) & np.concatenate(([True], codes[:-1] == 0x20)))
            ends = np.cumsum([len(t) + 1 for t in short])
            counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
        short, size = [], 0

    for text in texts:
        plain = (text or b"").translate(LOWER)
        if len(plain) > PIECE_BYTES:
            flush()
            parts = [_piece_hashes(p) for p in _pieces(plain)]
            hashes.extend(parts)
            counts.append(np.array([sum(map(len, parts))]))
            continue
        short.append(plain)
        size += len(plain)
        if size > PIECE_BYTES:
            flush()
    flush()
    if not counts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(counts).astype(np.int64)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """Column ``name`` of an Arrow batch as UTF-8 bytes."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], name: str = "text", limit: int = 8 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice take about ``limit`` bytes, or it is a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(name))), 0)  # copies no text
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def columns(df: DataFrame, **named: str) -> DataFrame:
    """Only the named columns of ``df``, under the operator's own names.

    Other columns, whatever their names, can then not clash with the
    operator's results.
    """
    return df.select(*[F.col(f"`{old}`").alias(new) for new, old in named.items()])


def record_batch(schema: pa.Schema, **values) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays or lists by column name."""
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for f in schema for v in [values[f.name]]],
        schema=schema,
    )
