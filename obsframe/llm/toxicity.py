"""Toxicity scores that see through disguised spelling.

A disguised word (``1d10t``, ``i.d.i.o.t``, ``iddioot``) is a clean word sent
through a noisy channel. Its possible readings form a character lattice, and a
letter-pair language model finds the likeliest path. Signs with spaces between
them (``m 0 r 0 n``) are read with word breaks as possible steps. Words are
weighted by how often they and their beginnings occur in toxic and other
labelled texts, and a logistic model of a text's strongest words gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import LOWER, columns, record_batch, slices, texts_of, word_hashes

#: Labelled rows the model is fitted on at most; a fixed sample by hash of the id.
LABELLED_ROWS = 50_000
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Slots that word features are hashed to.
SLOTS = 1 << 20
#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Log10 costs of the channel: writing a lookalike, adding a sign, repeating a letter.
SWAPPED, ADDED, REPEATED = -0.5, -2.5, -0.5
#: Words a task keeps at most.
CACHED_WORDS = 1 << 19

_EDGES = ".,!?:;%$&*#\"'()[]{}<>|-_=+~/\\`"
#: Edge signs that stand for no letter.
_MARKS = "".join(c for c in _EDGES if c not in LOOKALIKES)
#: Single letters, digits and signs with spaces between them.
_SPACED = re.compile(rb"""(?<=[ "(])(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|\xe2\x82\xac)(?: (?:[!-~]|[\xc3-\xdf][\x80-\xbf]|\xe2\x82\xac)){2,}(?=[.,!?:;"')]* )""")
#: Signs that a word written with spaces has at most, and the log10 cost of a word that no text holds.
_LONGEST, _UNKNOWN = 24, -2.0
_REPEATS = re.compile(r"(.)\1+")
#: Letters below this code point have statistics: Latin ones. Other characters end a word.
_CODES = 0x250
_IS_LETTER = np.array([chr(c).isalpha() for c in range(_CODES)] + [False])
#: Bytes of words kept, everything else a space.
_WORDS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
#: Checksum that whole words go on from, which tells them from beginnings.
_WHOLE = zlib.crc32(b"=")
_STRONGEST = 3
_PRIOR_ROWS = 10.0


@dataclass
class LetterModel:
    """Log10 probabilities of a letter after another; a space stands for the word's edge."""

    pairs: dict[str, float]
    unseen: float

    @classmethod
    def of(cls, counts: Counter) -> LetterModel:
        firsts = Counter()
        for pair, n in counts.items():
            firsts[pair[0]] += n
        letters = len(firsts) + 1
        return cls(
            {p: math.log10((n + 1) / (firsts[p[0]] + letters)) for p, n in counts.items()},
            -math.log10(max(2, sum(firsts.values()))),
        )

    def single(self, word: str) -> str:
        """The likeliest spelling of a word of letters only.

        Repeated letters are all that can be wrong with it, and every run of
        them is decided for itself: no lattice is needed.
        """
        return _REPEATS.sub(lambda run: run[0] if self.pairs.get(run[1] * 2, self.unseen) >= REPEATED else run[1], word)

    def restored(self, word: str) -> str:
        """The likeliest clean spelling of ``word``: the best path through the lattice of its readings."""
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        for paths in self._paths(word):
            pass
        return self._end(paths)[1]

    def beginnings(self, word: str) -> Iterator[tuple[float, str]]:
        """Score and likeliest clean spelling of the first sign of ``word``, the first two, and so on."""
        return map(self._end, self._paths(word))

    def _paths(self, word: str) -> Iterator[dict[str, tuple[float, tuple | None]]]:
        """After each sign of ``word``, the best path to every letter it can end with."""
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        for at, sign in enumerate(word):
            letters = [(sign, 0.0)] if sign.isalpha() else [(c, SWAPPED) for c in LOOKALIKES.get(sign, "")]
            found: dict[str, tuple[float, tuple | None]] = {}
            for last, (score, path) in paths.items():
                options = [(c, score + cost + self.pairs.get(last + c, self.unseen), (c, path)) for c, cost in letters]
                if not sign.isalpha():
                    options.append((last, score + ADDED, path))
                elif at and word[at - 1] == sign == last:
                    options.append((last, score + REPEATED, path))
                for c, total, way in options:
                    if c not in found or total > found[c][0]:
                        found[c] = (total, way)
            paths = found
            yield paths

    def _end(self, paths: dict[str, tuple[float, tuple | None]]) -> tuple[float, str]:
        last = max(paths, key=lambda c: (paths[c][0] + self.pairs.get(c + " ", self.unseen), c))
        score, path = paths[last]
        out = []
        while path:
            out.append(path[0])
            path = path[1]
        return score + self.pairs.get(last + " ", self.unseen), "".join(reversed(out))


def _plain(word: bytes) -> str:
    """``word`` without spaces and without signs at its edges."""
    return word.decode("utf-8", "replace").replace(" ", "").strip(_EDGES)


def _readings(word: bytes, letters: LetterModel) -> set[str]:
    """What ``word`` may stand for: itself without signs at its edges, restored where its spelling looks disguised.

    A sign at an edge may be punctuation or a letter (``$tupid``), so both are read.
    """
    text = word.decode("utf-8", "replace")
    core = text.strip(_EDGES)
    if not any(map(str.isalpha, core)):
        return {core}
    found = {core, letters.single(core)} if core.isalpha() else {letters.restored(text.rstrip(".,!?:;\"')"))}
    whole = text.strip(_MARKS)
    if whole[0] in LOOKALIKES or whole[-1] in LOOKALIKES:
        found.add(letters.restored(whole))
    return found


def _word_slots(texts: list[bytes | None]) -> np.ndarray:
    """A slot for every word of the texts."""
    return (word_hashes((t or b"").translate(_WORDS_ONLY) for t in texts)[0] % np.uint64(SLOTS)).astype(np.int64)


def _slots(word: str) -> list[int]:
    """Slots of a word's features: itself and its beginnings of four to six letters."""
    if not word:
        return []
    body = word.encode()
    found = [zlib.crc32(body, _WHOLE) % SLOTS]
    crc = done = 0
    for letters in (4, 5, 6):
        if len(word) < letters:
            break
        end = letters if len(body) == len(word) else len(word[:letters].encode())
        crc = zlib.crc32(body[done:end], crc)  # goes on from the beginning before
        done = end
        found.append(crc % SLOTS)
    return found


def _words(text: bytes | None) -> set[bytes]:
    """The distinct lower-case words of a text; runs of single signs are in it too, with their spaces."""
    plain = b" " + (text or b"").translate(LOWER) + b" "
    words = set(plain.split(b" "))
    words.discard(b"")
    words.update(_SPACED.findall(plain))
    return words


class _Kept(dict):
    """Results of a function of a word, the latest ``CACHED_WORDS`` or fewer of them."""

    def __init__(self, function) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


def _weights(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much likelier than ``share`` a text with the feature is toxic, as a difference of log odds."""
    p = (np.maximum(toxic, 0) + _PRIOR_ROWS * share) / (np.maximum(toxic, 0) + np.maximum(clean, 0) + _PRIOR_ROWS)
    return (np.log(p / (1 - p)) - math.log(share / (1 - share))).astype(np.float32)


@dataclass
class Spelling:
    """How words are spelt in a corpus: its letter pairs, and the log10 share of each word by slot."""

    letters: LetterModel
    known: np.ndarray

    def shares(self, words: list[str]) -> list[float]:
        """Of each word; words are made of letters only."""
        return self.known[_word_slots([" ".join(words).encode()])].tolist()


def _letter_pairs(text: str) -> np.ndarray:
    """How often each Latin letter follows each other one; number ``_CODES`` stands for the edge of a word."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), _CODES).astype(np.int64)
    codes[~_IS_LETTER[codes]] = _CODES
    return np.bincount(codes[:-1] * (_CODES + 1) + codes[1:], minlength=(_CODES + 1) ** 2)


def corpus_spelling(docs: DataFrame, text: str = "text") -> Spelling:
    """Letter pairs and word frequencies of all texts of ``docs``. Labels play no part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = np.zeros(SLOTS, np.int64), np.zeros((_CODES + 1) ** 2, np.int64)
        for batch in slices(batches):
            texts = texts_of(batch)
            words += np.bincount(_word_slots(texts), minlength=SLOTS)
            plain = b" ".join([b"", *(t for t in texts if t), b""]).translate(LOWER)
            pairs += _letter_pairs(plain.decode("utf-8", "replace"))
        # Pairs get the numbers below zero.
        for first, counts in ((0, words), (-len(pairs), pairs)):
            there = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"key": there + first, "n": counts[there]})

    found = columns(docs, text=text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = (found[c].to_numpy() for c in ("key", "n"))
    known = np.full(SLOTS, -np.inf, np.float32)
    known[key[key >= 0]] = np.log10(n[key >= 0] / max(1, n[key >= 0].sum()))
    pairs = Counter()
    for pair, times in zip((key[key < 0] + (_CODES + 1) ** 2).tolist(), n[key < 0].tolist()):
        letters = "".join(" " if c == _CODES else chr(c) for c in divmod(pair, _CODES + 1))
        if letters != "  ":
            pairs[letters] = times
    return Spelling(LetterModel.of(pairs), known)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    spelling: Spelling
    coefficients: np.ndarray

    def scores(self, texts: list[bytes | None], kept: _Kept) -> np.ndarray:
        if not self.coefficients[1:].any():
            return np.full(len(texts), 1 / (1 + math.exp(-self.coefficients[0])))
        return 1 / (1 + np.exp(-(_strongest(texts, kept) @ self.coefficients)))

    def weight_of(self, word: bytes) -> float:
        words = self.separated(word) if b" " in word else _readings(word, self.spelling.letters)
        slots = [s for w in words for s in _slots(w)]
        return max(map(self.weights.item, slots)) if slots else 0.0

    def separated(self, run: bytes) -> list[str]:
        """The likeliest words that the single signs of ``run`` spell: a word may end after each of them."""
        signs = run.decode("utf-8", "replace").replace(" ", "")
        if not any(map(str.isalpha, signs)):
            return []
        steps = [
            (start, end, score, word)
            for start in range(len(signs))
            for end, (score, word) in enumerate(self.spelling.letters.beginnings(signs[start : start + _LONGEST]), start + 1)
        ]
        shares = iter(self.spelling.shares([word for *_, word in steps if word]))
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(signs)
        for start, end, score, word in steps:
            total = best[start][0] + max(score + _UNKNOWN, next(shares) if word else -math.inf)
            if total > best[end][0]:
                best[end] = total, start, word
        words, at = [], len(signs)
        while at:
            _, at, word = best[at]
            words.append(word)
        return words[::-1]


def _strongest(texts: list[bytes | None], kept: _Kept) -> np.ndarray:
    """A one and the largest word weights of each text."""
    out = np.zeros((len(texts), 1 + _STRONGEST))
    out[:, 0] = 1
    for row, text in zip(out, texts):
        found = sorted(map(kept.__getitem__, _words(text)))[-_STRONGEST:]
        row[1 : 1 + len(found)] = [max(0.0, w) for w in reversed(found)]
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic model by Newton's method, slightly drawn to zero."""
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        pull = np.full(len(b), 0.1)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return b


def fit_toxicity(labelled: DataFrame, spelling: Spelling, text: str = "text", label: str = "toxic", rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from rows with a text and a 0/1 label; the caller bounds how many there are.

    Words are counted on the executors. Rows with a NULL label are left out.
    Without rows of both labels every text gets the share of toxic rows.
    """
    source = columns(labelled, text=text, label=label).filter("label IN (0, 1)").withColumn("label", F.col("label").cast("int"))
    letters = spelling.letters

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slots(word: bytes) -> list[int]:
            plain = _plain(word)
            return [s for w in {plain, letters.single(plain)} for s in _slots(w)]

        # Texts with the feature by label; the last column counts all texts.
        kept, counts = _Kept(slots), np.zeros((2, SLOTS + 1), np.int64)
        for batch in slices(batches):
            labels = batch.column(batch.schema.get_field_index("label")).to_pylist()
            for y, body in zip(labels, texts_of(batch)):
                counts[y, list({s for w in _words(body) for s in kept[w]} | {SLOTS})] += 1
        there = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"slot": there, "clean": counts[0, there], "toxic": counts[1, there]})

    counted = source.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = counted.toArrow()
    clean, toxic = np.zeros((2, SLOTS + 1), np.int64)
    clean[table["slot"].to_numpy()], toxic[table["slot"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    (clean, clean_rows), (toxic, toxic_rows) = ((n[:-1], int(n[-1])) for n in (clean, toxic))
    if not clean_rows or not toxic_rows:
        odds = 10.0 if toxic_rows else -10.0
        return ToxicityModel(np.zeros(SLOTS, np.float32), spelling, np.array([odds] + [0.0] * _STRONGEST))
    share = toxic_rows / (clean_rows + toxic_rows)
    # A labelled text is weighed by what the other texts say: its own count is taken off.
    without = (_weights(toxic, clean - 1, share), _weights(toxic - 1, clean, share))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [_Kept(ToxicityModel(w, spelling, np.zeros(1)).weight_of) for w in without]
        for batch in slices(batches):
            labels = batch.column(batch.schema.get_field_index("label")).to_pylist()
            rows = [_strongest([body], kept[y])[0].tolist() for y, body in zip(labels, texts_of(batch))]
            yield record_batch(pa.schema([("label", pa.int32()), ("row", pa.list_(pa.float64()))]), label=labels, row=rows)

    found = source.mapInArrow(weigh, "label int, row array<double>").limit(rows).toPandas()
    fitted = _logistic(np.array(found["row"].tolist()), found["label"].to_numpy(float))
    return ToxicityModel(_weights(toxic, clean, share), spelling, fitted)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``score``: 0 to 1, higher where a text is likelier toxic.

    Whole texts are read. NULL and empty texts get the score of a text without
    any telling word. All columns are passed on; an earlier column ``score``
    is replaced.
    """
    source = docs.drop(score)
    schema = T.StructType([*source.schema.fields, T.StructField(score, T.DoubleType())])
    model_ = source.sparkSession.sparkContext.broadcast(model)  # as large as SLOTS, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = _Kept(model_.value.weight_of)
        for batch in slices(batches, text):
            scores = model_.value.scores(texts_of(batch, text), kept)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score])

    return source.mapInArrow(run, schema)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.select(F.col(doc_id).alias("_key"), F.col(label).alias("toxic"))
        .filter("_key IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("_key"), "_key", "toxic")
        .limit(rows)
    )
    return docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_key")).select(F.col(text).alias("text"), "toxic")
