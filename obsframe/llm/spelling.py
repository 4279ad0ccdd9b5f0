"""Grouping the spellings of a word: words one edit apart, and the common form that rare ones stand for.

All words form a trie, kept as a distributed table of edges ``(node, child)``.
The search is a table of states ``(word, position, node, edits)``. Those without
an edit follow their own word. At every position they meet the edges of their
node and branch into states with one edit, which are near words if the rest of
the way ends another word.

A node's id is the exclusive or of random numbers for each character at its
place. The node at the end of a way then follows from the node after the edit
and the rest of the word. So all levels of the trie are joined at once, and a
state needs one step to its end, however long the word is. An edge also tells
which characters follow it, which ends most states before they are sent anywhere.

Near the root everything branches. So there are two tries, of the words and of
the reversed words, and each is searched only from the middle of a word on: one
of the two reaches every edit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.llm.text import columns, mixed, slices
from obsframe.sources.scratch import stored

LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A form is at least this many times as frequent as its variant.
FORM_FACTOR = 10
#: Distinct words that a task counts before it passes them on.
COUNTED = 1 << 19

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the runs of letters (A-Z, a-z and U+00C0 to U+00FF) of all texts, A-Z lower-cased, and how often they stand there."""
    run_of_letters = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for body in batch.column(0).to_pylist():
                if body:
                    found.update(run_of_letters.findall(body.translate(_LOWER)))
            if len(found) > COUNTED:
                yield rows()
                found.clear()
        yield rows()

    counted = columns(docs, text=text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class _Ways:
    """The ways of many words through one trie, character by character.

    ``own`` and ``later`` hold the ids of all beginnings of the words, with every
    character at its own place and one place later.
    """

    def __init__(self, words: list[str], backward: bool) -> None:
        self.backward = backward
        self.length = np.array([len(w) for w in words])
        joined = "".join(w[::-1] for w in words) if backward else "".join(words)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        self.first = np.cumsum(self.length) - self.length
        self.last = self.first + self.length
        place = np.arange(len(codes)) - np.repeat(self.first, self.length)
        self.own, self.later = self._beginnings(codes, place), self._beginnings(codes, place + 1)
        self.signs = np.append(codes % np.uint64(31) + np.uint64(1), np.uint64(0)).astype(np.int64)

    def _beginnings(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = codes << np.uint64(32) | place.astype(np.uint64) << np.uint64(1) | np.uint64(self.backward)
        return np.concatenate(([np.uint64(0)], np.bitwise_xor.accumulate(mixed(key)))).view(np.int64)

    def middle(self, length: np.ndarray) -> np.ndarray:
        """From where on words of ``length`` are searched in this trie."""
        return length - length // 2 if self.backward else length // 2

    def steps(self, since: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character, character and end of the word, for each place from ``since`` to before ``until`` in each word."""
        n = until - since
        word = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first + since, n)
        return self.first[word], at, self.last[word]

    def following(self, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Two bits that stand for the characters at ``at`` and after it, or the end of the word."""
        sign, after = (np.where(a < end, self.signs[np.minimum(a, len(self.signs) - 1)], 0) for a in (at, at + 1))
        return np.int64(1) << sign | np.int64(1) << (after + 32) % 64


def _edges(ways: _Ways) -> dict[str, np.ndarray]:
    """The edges that a word with one character less can meet from its middle on."""
    first, at, end = ways.steps(ways.middle(ways.length - 1), ways.length)
    start = ways.own[first]
    return {"node": start ^ ways.own[at], "child": start ^ ways.own[at + 1], "follows": ways.following(at + 1, end)}


def _states(ways: _Ways) -> dict[str, np.ndarray]:
    """States without an edit, with the rest of the way, and how it begins, after replacing or inserting a character."""
    first, at, end = ways.steps(ways.middle(ways.length), ways.length + 1)
    start, after = ways.own[first], np.minimum(at + 1, end)
    return {
        "id": start ^ ways.own[end],
        "node": start ^ ways.own[at],
        "replaced": ways.own[after] ^ ways.own[end],
        "inserted": ways.later[at] ^ ways.later[end],
        # No character can be replaced at the end of a word: -1 asks for more than any edge has.
        "replaced_next": np.where(at < end, ways.following(after, end), -1),
        "inserted_next": ways.following(at, end),
    }


def _in_both_tries(words: DataFrame, rows: Callable[[_Ways], dict[str, np.ndarray]], names: str) -> DataFrame:
    """The table of numbers that ``rows`` makes from the ways of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word", 1 << 18):
            for backward in (False, True):
                yield pa.RecordBatch.from_pydict(rows(_Ways(batch.column(0).to_pylist(), backward)))

    return words.select("word").mapInArrow(run, names)


def _ends(words: DataFrame) -> DataFrame:
    """``id, word, n``: the node at the end of every word in both tries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word", 1 << 18):
            for backward in (False, True):
                ways = _Ways(batch.column(0).to_pylist(), backward)
                yield pa.RecordBatch.from_arrays([pa.array(ways.own[ways.first] ^ ways.own[ways.last]), *batch.columns], names=["id", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "id long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of ``words`` (``word, n``; each once, none empty) that differ by one edit.

    An edit is one inserted, deleted or replaced code point.
    """
    edges = _in_both_tries(words, _edges, "node long, child long, follows long")
    edges = edges.groupBy("node", "child").agg(F.bit_or("follows").alias("follows"))
    states = _in_both_tries(words, _states, "id long, node long, replaced long, inserted long, replaced_next long, inserted_next long")

    def target(kind: str) -> Column:
        goes_on = F.col("follows").bitwiseAND(F.col(f"{kind}_next")) == F.col(f"{kind}_next")
        return F.when(goes_on, F.col("child").bitwiseXOR(F.col(kind)))

    # Each pair is found from one side: from the shorter word, or from the smaller id.
    replaced = F.when(target("replaced") > F.col("id"), target("replaced"))
    found = (
        states.join(edges, "node")
        .select("id", F.explode(F.array_compact(F.array(replaced, target("inserted")))).alias("target"))
    )
    ends = _ends(words)
    pairs = (
        found.join(ends.select(F.col("id").alias("target"), F.col("word").alias("b"), F.col("n").alias("b_n")), "target")
        .join(ends.select("id", F.col("word").alias("a"), F.col("n").alias("a_n")), "id")
        .filter(F.levenshtein("a", "b", 1) == 1)
    )
    both = F.inline(F.array(*[F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]))
    return pairs.select(both).distinct()


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``form`` is the most frequent near word (ties: the smallest), if it is at
    least ``factor`` (above 1) times as frequent, else NULL. ``root`` follows
    the forms to the last one; a word without a form is its own. Words are
    compared as they are. An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= factor * F.col("n")
    groups = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "spellings",
    )
    # Every form is `factor` times as frequent as the word before, which bounds the length of a chain; a round doubles the way.
    most = groups.agg(F.max("n")).first()[0] or 1
    roots = groups.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, factor)))) if most > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return groups.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
