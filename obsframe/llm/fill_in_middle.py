"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two places between its tokens (runs of ASCII letters, and every
other character for itself) and written as prefix, suffix, middle or as suffix,
prefix, middle, with a marker before each part. All work is done on UTF-8
bytes. Only characters of several bytes need care: a sparse index holds their
places and extra bytes, and a binary search in it turns a cut counted in bytes
into one counted in characters; between them, and in plain ASCII texts, the two
differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import slices, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes of a text whose token starts are listed at a time.
BLOCK = 1 << 16

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])


class WideCharacters:
    """The characters of a UTF-8 text that take several bytes: where they begin, and the extra bytes up to there."""

    def __init__(self, codes: np.ndarray) -> None:
        self.places = np.flatnonzero(codes >= 0xC0)  # first bytes
        lead = codes[self.places]
        self.extra = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))

    def characters(self, place: int) -> int:
        """Characters before byte ``place``, the first byte of a character or the end."""
        return place - int(self.extra[np.searchsorted(self.places, place)])


class Tokens:
    """The token starts of a UTF-8 text, counted by block so that only the blocks of a cut are listed."""

    def __init__(self, codes: np.ndarray) -> None:
        letter = _LETTER[codes]
        self.starts = ~letter & ((codes & 0xC0) != 0x80)
        self.starts[:1] |= letter[:1]
        self.starts[1:] |= letter[1:] & ~letter[:-1]
        blocks = [np.count_nonzero(self.starts[a : a + BLOCK]) for a in range(0, len(codes), BLOCK)]
        self.before = np.concatenate(([0], np.cumsum(blocks, dtype=np.int64)))

    def __len__(self) -> int:
        return int(self.before[-1])

    def place(self, n: int) -> int:
        """The byte after the first ``n`` tokens."""
        if n == len(self):
            return len(self.starts)
        block = int(np.searchsorted(self.before, n, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self.starts[block * BLOCK : (block + 1) * BLOCK])[n - self.before[block]])


def rearranged(text: bytes, draws: tuple[int, int, int, int], rate: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> dict:
    """One text as ``n`` tokens, ``form``, lengths in characters and ``output``; ``draws`` are its random numbers."""
    codes = np.frombuffer(text, np.uint8)
    tokens = Tokens(codes)
    row = {"n": len(tokens), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or draws[2] % 100 >= rate or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return row
    a, b = (tokens.place(n) for n in sorted(d % (len(tokens) + 1) for d in draws[:2]))
    wide = WideCharacters(codes)
    first = wide.characters(a)
    row |= {"prefix_chars": first, "middle_chars": wide.characters(b) - first}
    prefix, suffix = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
    psm = draws[3] % 100 >= suffix_first
    parts = (prefix, suffix) if psm else (suffix, prefix)
    return row | {"form": "psm" if psm else "spm", "output": b"".join((*parts, MIDDLE.encode(), text[a:b]))}


def with_fill_in_middle(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    rate: int = REARRANGED,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """``docs`` with the struct column ``fim``: ``n, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm``, ``spm`` or ``plain``; plain texts are passed on as
    they are: ``rate`` leaves them out, or they are empty or hold a marker.
    The cuts depend on the seed and the id only, so repeated rows are cut
    alike. NULL texts count as empty, a NULL id as an empty one. All columns
    are passed on, but for an earlier ``fim``.
    """
    source = docs.drop("fim")
    result = T.StructType.fromDDL("fim struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    kind = pa.struct(
        [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            keys = batch.column(batch.schema.get_field_index(doc_id)).to_pylist()
            rows = []
            for key, body in zip(keys, texts_of(batch, text)):
                drawn = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                draws = tuple(int.from_bytes(drawn[i : i + 4], "big") for i in (0, 4, 8, 12))
                rows.append(rearranged(body or b"", draws, rate, suffix_first))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "fim"])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, *result.fields]))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.

    Rearranged texts hold no marker of their own, so each marker stands once.
    """

    def part(after: str, before: str | None) -> Column:
        rest = F.substring_index(output, after, -1)
        return F.substring_index(rest, before, 1) if before else rest

    middle = part(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(output)
    )
