"""Licence notices by an exact set-similarity join of text blocks with templates.

A block matches a template when it holds at least 80 % of the template's
distinct words, among them all that name the licence. The blocks are all windows of words a little longer than the
template; line ends make no difference, so wrapped notices are found and words
scattered over a long line are not. Template words are put in one global order, rarest
in the corpus first. A match must then share a word of the template's prefix,
must be long enough, and from the place of the first shared word enough words
must be left; only blocks that pass these filters are compared in full, so no
match is missed. Where blocks overlap, the one that names more wins: a notice of
the GNU Lesser General Public License is none of the GNU General Public License.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import slices, texts_of

#: Notices and beginnings of full licence texts, by label: ``(words that name the licence, text)``.
TEMPLATES = {
    "agpl-3": (
        ("gnu affero general 3", "licensed under the GNU Affero General Public License version 3"),
        ("gnu affero general 3", "GNU Affero General Public License version 3 19 November 2007"),
    ),
    "apache": (("apache", "released under the Apache License"),),
    "apache-2": (
        ("apache 2", "licensed under the Apache License version 2.0"),
        ("apache 2", "Apache License version 2.0 January 2004"),
        ("", "you may not use this file except in compliance with the License"),
    ),
    "bsd": (
        ("bsd", "released under the BSD License"),
        ("", "redistribution and use in source and binary forms with or without modification are permitted"),
    ),
    "cc-by": (("cc by", "licensed under CC BY 4.0"), ("commons attribution", "licensed under a Creative Commons Attribution license")),
    "cc-by-nc": (
        ("cc by nc", "licensed under CC BY-NC 4.0"),
        ("commons attribution noncommercial", "licensed under a Creative Commons Attribution NonCommercial license"),
    ),
    "cc-by-nc-nd": (
        ("cc by nc nd", "licensed under CC BY-NC-ND 4.0"),
        ("commons attribution noncommercial noderivatives", "licensed under a Creative Commons Attribution NonCommercial NoDerivatives license"),
    ),
    "cc-by-nc-sa": (
        ("cc by nc sa", "licensed under CC BY-NC-SA 4.0"),
        ("commons attribution noncommercial sharealike", "licensed under a Creative Commons Attribution NonCommercial ShareAlike license"),
    ),
    "cc-by-nd": (
        ("cc by nd", "licensed under CC BY-ND 4.0"),
        ("commons attribution noderivatives", "licensed under a Creative Commons Attribution NoDerivatives license"),
    ),
    "cc-by-sa": (
        ("cc by sa", "licensed under CC BY-SA 4.0"),
        ("commons attribution sharealike", "licensed under a Creative Commons Attribution ShareAlike license"),
    ),
    "gpl": (
        ("gnu general", "released under the GNU General Public License"),
        ("gnu general", "you can redistribute it and or modify it under the terms of the GNU General Public License"),
    ),
    "gpl-2": (
        ("gnu general 2", "licensed under the GNU General Public License version 2"),
        ("gnu general 2", "GNU General Public License as published by the Free Software Foundation either version 2 of the License"),
        ("gnu general 2", "GNU General Public License version 2 June 1991"),
    ),
    "gpl-3": (
        ("gnu general 3", "licensed under the GNU General Public License version 3"),
        ("gnu general 3", "GNU General Public License as published by the Free Software Foundation either version 3 of the License"),
        ("gnu general 3", "GNU General Public License version 3 29 June 2007"),
    ),
    "lgpl": (
        ("gnu lesser general", "released under the GNU Lesser General Public License"),
        ("gnu lesser general", "you can redistribute it and or modify it under the terms of the GNU Lesser General Public License"),
    ),
    "lgpl-2.1": (
        ("gnu lesser general 2 1", "licensed under the GNU Lesser General Public License version 2.1"),
        ("gnu lesser general 2 1", "GNU Lesser General Public License as published by the Free Software Foundation either version 2.1 of the License"),
        ("gnu lesser general 2 1", "GNU Lesser General Public License version 2.1 February 1999"),
    ),
    "lgpl-3": (
        ("gnu lesser general 3", "licensed under the GNU Lesser General Public License version 3"),
        ("gnu lesser general 3", "GNU Lesser General Public License as published by the Free Software Foundation either version 3 of the License"),
        ("gnu lesser general 3", "GNU Lesser General Public License version 3 29 June 2007"),
    ),
    "mit": (
        ("mit", "released under the MIT License"),
        ("", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ),
    "mpl-2": (
        ("mozilla 2", "subject to the terms of the Mozilla Public License version 2.0"),
        ("mozilla 2", "Mozilla Public License version 2.0 1. Definitions"),
    ),
}
#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
CONTAINMENT = 0.8

#: Bytes of words lower-cased, line ends kept, everything else a space. Non-ASCII characters belong to words.
_WORDS = bytes(
    b + 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() or b == 0x0A else 0x20 for b in range(256)
)


Templates = Mapping[str, tuple[tuple[str, str], ...]]


def words_of(text: str) -> list[bytes]:
    """The words of ``text``: ASCII letters (lower-cased) and digits, and all non-ASCII characters."""
    return text.encode().translate(_WORDS).split()


@dataclass
class Template:
    label: str
    names: frozenset[bytes]
    words: list[bytes]  # distinct, rarest first
    need: int
    span: int  # words in a block
    prefix: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.prefix = self.words[: len(self.words) - self.need + 1]

    def containment(self, block: set[bytes]) -> float:
        """Share of the template's words in ``block``; 0 as soon as too few can be left."""
        if len(block) < self.need or not self.names <= block:
            return 0.0
        common = 0
        for at, word in enumerate(self.words):
            if word in block:
                common += 1
            elif common + len(self.words) - at - 1 < self.need:
                return 0.0
        return common / len(self.words)

    def places(self, words: list[bytes], hits: list[int]) -> list[tuple[int, float]]:
        """First word and containment of the best block of each notice; ``hits`` are the places of all prefix words."""
        found: list[tuple[int, float]] = []
        since, tried = -self.span, 0
        for hit in hits:
            first, tried = max(tried, hit - self.span + 1), hit + 1
            if not self.containment(set(words[first : hit + self.span])):
                continue
            for at in range(first, tried):
                share = self.containment(set(words[at : at + self.span]))
                if share and at >= since + self.span:
                    since = at
                    found.append((at, share))
                elif share and share >= found[-1][1]:
                    found[-1] = at, share
        return found


def _telling(found: list[tuple[int, float, Template]]) -> list[tuple[int, float, Template]]:
    """The blocks (first word, containment, template) that overlap none naming the licence more closely, or as closely with more words."""
    found = sorted(found, key=lambda f: f[0])
    beaten = set()

    def beats(a: Template, b: Template) -> bool:
        return a.names > b.names or (a.names == b.names and a.label == b.label and len(a.words) > len(b.words))

    for i, (at, _, template) in enumerate(found):
        for j in range(i + 1, len(found)):
            other = found[j][2]
            if found[j][0] >= at + template.span:
                break
            if beats(other, template):
                beaten.add(i)
            elif beats(template, other):
                beaten.add(j)
    return [f for i, f in enumerate(found) if i not in beaten]


def word_frequencies(docs: DataFrame, words: set[bytes], text: str = "text") -> Counter:
    """In how many texts each of ``words`` stands, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches, text):
            for body in texts_of(batch, text):
                found.update(words.intersection((body or b"").translate(_WORDS).split()))
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    totals = docs.select(F.col(text)).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["word"]): r["n"] for r in totals.collect()})


def ordered_templates(docs: DataFrame, templates: Templates, containment: float, text: str = "text") -> list[Template]:
    """The templates with their words in the order of their frequency in ``docs``."""
    rows = [(label, frozenset(words_of(names)), words_of(body)) for label, notices in templates.items() for names, body in notices]
    frequency = word_frequencies(docs, set().union(*(row for _, _, row in rows)), text)
    return [
        Template(
            label,
            names,
            sorted(set(row), key=lambda w: (frequency[w], w)),
            math.ceil(containment * len(set(row)) - 1e-9),
            math.ceil(len(row) / containment - 1e-9),
        )
        for label, names, row in rows
        if row
    ]


def with_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Templates = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``docs`` with the struct column ``licenses``.

    Its fields: ``n_words``; ``phrases``, an array of ``(label, word)`` with the
    place (from 0) of the first word of every phrase found, by place; and
    ``blocks``, an array of ``(label, line, containment)`` for every label and
    line (from 0) in which a matching block begins. NULL and empty texts have no words and empty arrays. All
    other columns are passed on; an earlier column ``licenses`` is replaced.
    """
    source = docs.drop("licenses")
    ordered = ordered_templates(source, templates, containment, text)
    by_word: dict[bytes, list[int]] = {}
    for n, template in enumerate(ordered):
        for word in template.prefix:
            by_word.setdefault(word, []).append(n)
    labels = {" ".join(w.decode() for w in words_of(p)).encode(): label for p, label in phrases.items()}
    marks = {p: max(p.split(), key=len) for p in labels}

    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
            ("blocks", pa.list_(pa.struct([("label", pa.string()), ("line", pa.int64()), ("containment", pa.float64())]))),
        ]
    )

    def describe(body: bytes | None) -> dict:
        plain = (body or b"").translate(_WORDS)
        words = plain.split()
        found = []
        if any(mark in plain for mark in marks.values()):
            row = b" " + b" ".join(words) + b" "
            for phrase, label in labels.items():
                at, seen, place = row.find(b" " + phrase + b" "), 0, 0
                while at >= 0:
                    place += row.count(b" ", seen, at)
                    seen = at
                    found.append({"label": label, "word": place})
                    at = row.find(b" " + phrase + b" ", at + 1)
        hits: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            if word in by_word:
                for n in by_word[word]:
                    hits.setdefault(n, []).append(at)
        blocks: dict[tuple[str, int], float] = {}
        matches = _telling([(at, share, ordered[n]) for n, places in hits.items() for at, share in ordered[n].places(words, places)])
        line_ends = list(accumulate(len(line.split()) for line in plain.split(b"\n"))) if matches else []
        for at, share, template in matches:
            key = template.label, bisect_right(line_ends, at)
            blocks[key] = max(share, blocks.get(key, 0.0))
        return {
            "n_words": len(words),
            "phrases": sorted(found, key=lambda f: (f["word"], f["label"])),
            "blocks": [{"label": a, "line": b, "containment": c} for (a, b), c in sorted(blocks.items())],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = pa.array([describe(t) for t in texts_of(batch, text)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=[*batch.schema.names, "licenses"])

    result = T.StructType.fromDDL(
        "licenses struct<n_words: long, phrases: array<struct<label: string, word: long>>, "
        "blocks: array<struct<label: string, line: long, containment: double>>>"
    )
    return source.mapInArrow(run, T.StructType([*source.schema.fields, *result.fields]))
