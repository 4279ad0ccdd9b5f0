"""Log-probabilities of texts under a smoothed word-pair model, as a weighted backoff automaton.

States are the words seen in training. A state has an arc for every word seen
after it and a failure arc to the root, which has an arc for every word.
Reading a text moves through the automaton once from left to right and adds up
the weights of the arcs taken.

The whole automaton may be larger than any machine. Texts are dealt into blocks
of bounded size; a block asks for the total of each distinct word and pair it
holds, naming how often it counts for training there. Requests are cut into
ranges of keys, one for each block, and a range is added up over all blocks. With
more than ``FAN_OUT`` blocks this takes steps: each puts the requests of that many
blocks together and cuts them into finer ranges, until a range holds the requests
of all blocks. The totals go back the same way. So every task stays as small as a
block, and no block sends more than ``FAN_OUT`` rows in a step. With the totals a
block builds just the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.llm.text import columns, mixed, record_batch, slices, texts_of, word_hashes
from obsframe.sources.scratch import stored

#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20
#: Most blocks whose requests are put together in one step, and most ranges that a request is cut into. Every step
#: stores and exchanges all requests once more, so one has to do for tens of GB; a range then still holds over 100 keys.
FAN_OUT = 8192
#: Weight of the word model against a state's own counts, in words.
PRIOR_WORDS = 500.0

_END, _START = np.uint64(1), np.uint64(2)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane: the planes of high bytes compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.uint64)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the number of tokens per text."""
    words, counts = word_hashes(texts)
    return np.insert(words, np.cumsum(counts), _END), counts + 1


def _pairs(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state before each token, and the key of the arc that the token would take from it."""
    states = np.concatenate(([_START], tokens[:-1]))
    states[np.cumsum(counts)[:-1]] = _START
    return states, mixed(states * np.uint64(0x9E3779B97F4A7C15) + tokens)


@dataclass
class BackoffAutomaton:
    """The part of the automaton that some texts can reach; keys are ascending.

    ``seen`` is how often each key (a word, or a pair of words) occurs in the
    training texts, ``starts`` the number of those texts.
    """

    keys: np.ndarray
    seen: np.ndarray
    starts: int
    tokens: int
    words: int
    prior: float = PRIOR_WORDS

    def times(self, keys: np.ndarray) -> np.ndarray:
        return self.seen[np.searchsorted(self.keys, keys)].astype(np.float64)

    def root(self, tokens: np.ndarray) -> np.ndarray:
        """Probability on the root's arcs, where every unseen word shares one."""
        return (self.times(tokens) + 1) / (self.tokens + self.words + 1)

    def traverse(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 weight of every step: the arc of the state, or its failure arc and the root's arc."""
        states, pairs = _pairs(tokens, counts)
        first = states == _START
        leaving = np.full(len(states), float(self.starts))
        leaving[~first] = self.times(states[~first])
        on_arc, at_root = self.times(pairs), self.root(tokens)
        failure = np.log10(self.prior / (leaving + self.prior))
        arc = np.log10((on_arc + self.prior * at_root) / (leaving + self.prior))
        return np.where(on_arc > 0, arc, failure + np.log10(at_root))


def _training_totals(source: DataFrame, parts: int) -> tuple[int, int, int, int]:
    """Training tokens, distinct training tokens, training texts, and bytes of all texts."""
    schema = pa.schema([("part", pa.int64()), ("words", pa.binary()), ("tokens", pa.int64()), ("texts", pa.int64()), ("size", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tokens, texts, size = np.empty(0, np.uint64), 0, 0, 0
        for batch in slices(batches):
            bodies = texts_of(batch)
            size += sum(len(b or b"") for b in bodies)
            learnt = [b for b, t in zip(bodies, batch.column(batch.schema.get_field_index("train")).to_pylist()) if t]
            if learnt:
                new, n = _tokens(learnt)
                found = np.union1d(found, new)
                tokens, texts = tokens + int(n.sum()), texts + len(learnt)
        shares = _parts(found, parts)
        rest = [0] * (len(shares) - 1)
        yield record_batch(
            schema,
            part=[p for p, _, _ in shares],
            words=[_packed(np.diff(found[a:b], prepend=np.uint64(0))) for _, a, b in shares],
            tokens=[tokens, *rest],
            texts=[texts, *rest],
            size=[size, *rest],
        )

    def merge(table: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([np.cumsum(_unpacked(w), dtype=np.uint64) for w in table["words"].to_pylist()]))
        totals = {c: [sum(table[c].to_pylist())] for c in ("tokens", "texts", "size")}
        return pa.table({"words": [len(words)], **totals})

    rows = source.mapInArrow(count, "part long, words binary, tokens long, texts long, size long")
    found = rows.groupBy("part").applyInArrow(merge, "words long, tokens long, texts long, size long")
    return tuple(v or 0 for v in found.agg(*[F.sum(c) for c in ("tokens", "words", "texts", "size")]).first())


def _parts(keys: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Ascending keys cut into ``n`` equal ranges of all keys: number, first and end place. Never none."""
    part = (keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
    return [(int(part[a]) if b else 0, a, b) for a, b in zip(edges, edges[1:])]


def _steps(blocks: int) -> tuple[int, int]:
    """How many steps bring the requests of all blocks together, and how many of them each step joins."""
    steps = 1
    while FAN_OUT**steps < blocks:
        steps += 1
    return steps, next(fan for fan in range(1, FAN_OUT + 1) if fan**steps >= blocks)


_REQUESTS = "sender long, receiver long, part long, keys binary, times binary"
_ANSWERS = "sender long, part long, whole long, totals binary"


def _requests(sender: int, keys: np.ndarray, times: np.ndarray, fan: int, ranges: int) -> pa.Table:
    """A row for each range of keys: ``receiver`` and ``part`` name the task that puts it together with others."""
    shares = _parts(keys, ranges)
    return pa.table(
        {
            "sender": np.full(len(shares), sender, np.int64),
            "receiver": np.full(len(shares), sender // fan, np.int64),
            "part": pa.array([p for p, _, _ in shares], pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in shares], pa.binary()),
            "times": pa.array([_packed(times[a:b]) for _, a, b in shares], pa.binary()),
        }
    )


def _together(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of several requests, each request key's place among them, and where requests end."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in requests["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, place, np.cumsum([len(k) for k in keys])


def _sums(requests: pa.Table, place: np.ndarray, size: int) -> np.ndarray:
    times = np.concatenate([_unpacked(t) for t in requests["times"].to_pylist()])
    return np.bincount(place, weights=times, minlength=size).astype(np.int64)


def _answers(requests: pa.Table, totals: np.ndarray, ends: np.ndarray, fan: int) -> pa.Table:
    """The totals of each request's keys; ``whole`` is the range that the sender had cut up."""
    return pa.table(
        {
            "sender": requests["sender"],
            "part": requests["part"],
            "whole": requests["part"].to_numpy() // fan,
            "totals": pa.array([_packed(t) for t in np.split(totals, ends[:-1])], pa.binary()),
        }
    )


def _in_order(answers: pa.Table) -> np.ndarray:
    return np.concatenate([_unpacked(t) for t in answers.sort_by("part")["totals"].to_pylist()])


def _totals(requests: DataFrame, steps: int, fan: int) -> DataFrame:
    """For every request of the blocks, the sums of its keys' times over all blocks."""

    def join(ranges: int):
        def run(table: pa.Table) -> pa.Table:
            keys, place, _ = _together(table)
            return _requests(table["receiver"][0].as_py(), keys, _sums(table, place, len(keys)), fan, ranges)

        return run

    def add(table: pa.Table) -> pa.Table:
        keys, place, ends = _together(table)
        return _answers(table, _sums(table, place, len(keys))[place], ends, fan)

    def hand_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, ends = _together(table)
        return _answers(table, _in_order(answers)[place], ends, fan)

    waiting = []
    for step in range(2, steps + 1):
        waiting.append(stored(requests, "requests"))
        requests = waiting[-1].groupBy("receiver", "part").applyInArrow(join(fan**step), _REQUESTS)
    answers = requests.groupBy("receiver", "part").applyInArrow(add, _ANSWERS)
    for earlier in reversed(waiting):
        answers = earlier.groupBy("receiver", "part").cogroup(answers.groupBy("sender", "whole")).applyInArrow(hand_back, _ANSWERS)
    return answers


def text_log_probabilities(
    docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", prior: float = PRIOR_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    The model learns from the rows for which ``train`` (over the columns of
    ``docs``) holds. Tokens are words (A-Z lower-cased, split on ASCII white
    space) and an end after each text. ``n_known`` counts tokens seen in
    training. ``base_score`` is the log10 probability by single words with one
    added to every count, ``score`` that of the automaton. NULL and empty texts
    are an end alone. Without training rows all tokens are unknown. Ids must be
    integers; repeated and NULL ids give a row each.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    n_train, n_words, n_texts, size = _training_totals(source, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(1, -(-size // block_bytes))
    steps, fan = _steps(blocks)
    dealt = source.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        bodies = table["text"].cast(pa.binary()).to_pylist()
        tokens, counts = _tokens(bodies)
        keys, place = np.unique(np.concatenate([tokens, _pairs(tokens, counts)[1]]), return_inverse=True)
        return tokens, counts, keys, place

    def ask(table: pa.Table) -> pa.Table:
        _, counts, keys, place = keys_of(table)
        learnt = np.repeat(table["train"].to_numpy(), counts)
        times = np.bincount(place[np.tile(learnt, 2)], minlength=len(keys))
        return _requests(table["block"][0].as_py(), keys, times, fan, fan)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, counts, keys, _ = keys_of(texts)
        automaton = BackoffAutomaton(keys, _in_order(answers), n_texts, n_train, n_words, prior)
        firsts = np.cumsum(counts) - counts
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": counts,
                "n_known": np.add.reduceat((automaton.times(tokens) > 0).astype(np.int64), firsts),
                "train_tokens": np.full(len(counts), n_train, np.int64),
                "base_score": np.add.reduceat(np.log10(automaton.root(tokens)), firsts),
                "score": np.add.reduceat(automaton.traverse(tokens, counts), firsts),
            }
        )

    answers = _totals(dealt.groupBy("block").applyInArrow(ask, _REQUESTS), steps, fan)
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
