"""Language identification by prediction by partial matching.

Each language has a context tree of the byte strings that are common in its
words. It predicts a byte from the longest known context of up to ``ORDER``
bytes; where the byte never followed that context, the probability of an escape
is paid and the next shorter context takes over, without the bytes that the
longer one would have predicted. Negative log-probabilities add up to the code
length of a text, and the language with the shortest code wins.

The trees don't change while texts are scored. So the code length of every known
string and the cost of leaving every context are worked out once, for all
languages side by side, and scoring only looks them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import columns, slices, texts_of
from obsframe.sources.scratch import stored

#: Bytes of context.
ORDER = 4
#: A string is kept when at least this share of its language's bytes end one; so a tree has at most ORDER / LEAST_SHARE
#: strings besides single bytes.
LEAST_SHARE = 2e-6
#: Languages that are told apart: the most frequent ones.
LANGUAGES = 200
UNKNOWN = "und"
#: Distinct words that a task counts before it passes their strings on.
COUNTED = 1 << 18
#: Bytes of words looked up at a time; longer words, as in scripts without spaces, are read in parts of this size.
PART = 1 << 16

# ASCII letters lower-cased; other ASCII characters tell nothing of the language and end a word.
_LETTERS = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _words(text: bytes) -> list[bytes]:
    """The words of a text, lower-cased, in parts of at most ``PART`` bytes."""
    words = text.translate(_LETTERS).split()
    return words if len(text) <= PART else [w[a : a + PART] for w in words for a in range(0, len(w), PART)]


def _parts(words: list[bytes]) -> Iterator[slice]:
    """``words`` in runs of about ``PART`` bytes."""
    ends = np.cumsum([len(w) for w in words])
    cuts = [0, *(np.flatnonzero(np.diff(ends // PART)) + 1).tolist(), len(words)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _codes(words: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every word: the strings of 1 to ``longest`` bytes that end there, and the word's number.

    A string is written as a number with a leading 1, and a word begins with a
    space, which is not scored. Strings don't reach over the beginning of their
    word; there the number is 0.
    """
    joined = np.frombuffer(b"".join(b" " + w for w in words), np.uint8).astype(np.uint64)
    word = np.cumsum(joined == 0x20) - 1
    place = np.arange(len(joined)) - np.flatnonzero(joined == 0x20)[word]
    codes = np.zeros((longest, len(joined)), np.uint64)
    text = np.zeros(len(joined), np.uint64)
    for n in range(longest):
        text[n:] |= joined[: max(0, len(joined) - n)] << np.uint64(8 * n)
        codes[n] = np.where(place >= n, text | np.uint64(1 << 8 * (n + 1)), 0)
    scored = place > 0
    return codes[:, scored], word[scored]


def _bits(strings: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code length of the last byte of each string, and the cost of leaving it as a context, by language."""
    chance, escape = np.zeros_like(n), np.zeros_like(n)
    for size in range(1, _longest(strings) + 1):
        own = np.flatnonzero((strings >= 1 << 8 * size) & (strings < 1 << 8 * (size + 1)))
        context, first, group = np.unique(strings[own] >> np.uint64(8), return_index=True, return_inverse=True)
        # The same byte after the context without its first byte.
        below = (strings[own] & np.uint64((1 << 8 * (size - 1)) - 1)) | np.uint64(1 << 8 * (size - 1))
        shorter = chance[np.searchsorted(strings, below)] if size > 1 else np.full_like(n[own], 1 / 256)
        seen = n[own] > 0
        total, kinds, taken = (np.add.reduceat(v, first, axis=0) for v in (n[own], seen.astype(float), shorter * seen))
        size_of = np.maximum(total + kinds, 1)
        left = np.where(total > 0, kinds / size_of / np.maximum(1 - taken, 1e-9), 1.0)
        chance[own] = np.where(seen, n[own] / size_of[group], left[group] * shorter)
        if size > 1:
            escape[np.searchsorted(strings, context)] = -np.log2(left)
    return -np.log2(np.maximum(chance, 1e-30)).astype(np.float32), escape.astype(np.float32)


def _longest(strings: np.ndarray) -> int:
    """Bytes of the longest string."""
    return (int(strings[-1]).bit_length() - 1) // 8


@dataclass
class LanguageModel:
    """Known strings of all languages in ascending order, with two numbers for each language.

    ``bits[i, l]`` is the code length of the last byte of string ``i`` after
    the bytes before it; ``escape[i, l]`` is what it costs to leave string
    ``i`` as a context.
    """

    languages: list[str]
    strings: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    @classmethod
    def of(cls, langs: np.ndarray, strings: np.ndarray, times: np.ndarray) -> LanguageModel:
        """From the number of times that each string stands in each language."""
        languages, column = np.unique(langs.astype(str), return_inverse=True)
        single = np.arange(256, 512, dtype=np.uint64)
        known, row = np.unique(np.concatenate([single, strings.astype(np.uint64)]), return_inverse=True)
        n = np.zeros((len(known), len(languages)))
        n[row[256:], column] = times
        return cls(languages.tolist(), known, *_bits(known, n))

    def _find(self, strings: np.ndarray) -> np.ndarray:
        """The row of each string, -1 for unknown ones."""
        at = np.minimum(np.searchsorted(self.strings, strings), len(self.strings) - 1)
        return np.where(self.strings[at] == strings, at, -1)

    def code_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits of every word in every language."""
        out = np.zeros((len(words), len(self.languages)))
        for part in _parts(words):
            codes, word = _codes(words[part], _longest(self.strings))
            bits = np.zeros((len(word), len(self.languages)))
            left = np.arange(len(word))
            for size in range(len(codes), 0, -1):
                row = self._find(codes[size - 1, left])
                bits[left[row >= 0]] += self.bits[row[row >= 0]]
                left = left[row < 0]
                row = self._find(codes[size - 1, left] >> np.uint64(8))
                bits[left[row >= 0]] += self.escape[row[row >= 0]]
            out[part] = np.add.reduceat(bits, np.flatnonzero(np.diff(word, prepend=-1)), axis=0)
        return out


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER, least_share: float = LEAST_SHARE, languages: int = LANGUAGES
) -> LanguageModel:
    """Context trees of the languages in column ``lang``, from all rows of ``docs``.

    Rows without a language or text are left out. Without any others the
    model knows no language.
    """
    source = columns(docs, text=text, lang=lang).filter("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def strings() -> Iterator[pa.RecordBatch]:
            for language, words in found.items():
                distinct, times = list(words), np.fromiter(words.values(), np.int64)
                for part in _parts(distinct):
                    codes, word = _codes(distinct[part], order + 1)
                    known, at = np.unique(codes, return_inverse=True)
                    n = np.bincount(at.ravel(), np.tile(times[part][word], order + 1)).astype(np.int64)
                    there = known > 0  # 0 stands for strings longer than what is there of the word
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [language] * int(there.sum()), "string": known[there].astype(np.int64), "n": n[there]}
                    )
            found.clear()

        for batch in slices(batches):
            for language, body in zip(batch.column(batch.schema.get_field_index("lang")).to_pylist(), texts_of(batch)):
                found.setdefault(language, Counter()).update(_words(body))
            if sum(map(len, found.values())) > COUNTED:
                yield from strings()
        yield from strings()

    counted = stored(source.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")), "strings")
    # Single bytes are numbers below 512, and their sum is the size of a language.
    sizes = counted.filter("string < 512").groupBy("lang").agg(F.sum("n").alias("size"))
    largest = sizes.orderBy(F.desc("size"), "lang").limit(languages)
    common = counted.join(F.broadcast(largest), "lang").filter((F.col("string") < 512) | (F.col("n") >= F.lit(least_share) * F.col("size")))
    rows = common.select("lang", "string", "n").toArrow()
    return LanguageModel.of(*(rows[c].to_numpy() for c in rows.column_names))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability.

    Languages count as equally likely beforehand; equal code lengths go to the
    language that sorts first. NULL texts, texts without a letter and any text
    under a model without languages are ``und`` with probability 0. All columns
    are passed on, but for earlier ones of the two names.
    """
    source = docs.drop(lang, score)
    schema = T.StructType([*source.schema.fields, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            number: dict[bytes, int] = {}
            texts = texts_of(batch, text)
            rows = [[number.setdefault(w, len(number)) for w in _words(t or b"")] for t in texts]
            bits = model.code_lengths(list(number))
            best, sure = [], []
            for body, row in zip(texts, rows):
                if not model.languages or not row or not _has_letter(body):
                    best.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = bits[row].sum(axis=0)
                best.append(model.languages[int(total.argmin())])
                sure.append(float(1 / np.exp2(total.min() - total).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(sure, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)


def _has_letter(text: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return any(0x61 <= b | 0x20 <= 0x7A for b in text[:64]) or any(c.isalpha() for c in text.decode("utf-8", "replace"))
