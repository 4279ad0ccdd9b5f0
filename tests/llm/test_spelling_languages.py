"""Fill-in-middle forms, language identification and spelling groups; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsframe.llm import fill_in_middle, language_id, spelling

TEXTS = [
    None, "", "a", "é", "plain ascii text, with signs.\n", "ünï©ode 日本語 text 😀 and more 😀😀", "holds <S> already", "<", "<P", "S>x<M",
    "ab<" * 50, "日本語" * 30_000, "word " * 20_000, "\x00\n\t 1234", "same", "same",
]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i // 40 if i < 40 else i, TEXTS[i % len(TEXTS)], "clash", "clash") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame([(None, "no id", None, None), *rows], "doc_id long, text string, fim string, form string")
    made = fill_in_middle.with_fill_in_middle(docs)
    back = fill_in_middle.restored_text(F.col("fim.output"), F.col("fim.form"))
    return made.select("doc_id", "text", "fim.*", back.alias("restored")).collect()


def test_rearranged_texts_follow_the_rules(made):
    for row in made:
        text = row["text"] or ""
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        drawn = sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
        assert row["n"] == len(tokens)
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            assert (row["form"], row["output"], row["prefix_chars"], row["middle_chars"]) == ("plain", text, None, None)
            continue
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
        wanted = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert row["form"] == ("spm" if h[3] % 100 < 20 else "psm") and row["output"] == wanted
        assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))


def test_rearranged_texts_can_be_restored(made):
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    assert all(r["restored"] == (r["text"] or "") for r in made)


def test_fill_in_middle_of_an_empty_table(spark):
    assert fill_in_middle.with_fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def _sentences(words: str, n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words.split(), 12)) for _ in range(n)]


ENGLISH = "the house of water and with every morning light was never quite through their thought shining though"
GERMAN = "das haus der schönen straße und nicht ohne wasser zwischen über schnell gegangen möchte gewesen durch"
JAPANESE = "これは本です 今日は天気が良い 日本語を話します 私は学生です"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(t, lang) for n, (lang, words) in enumerate({"en": ENGLISH, "de": GERMAN, "ja": JAPANESE}.items()) for t in _sentences(words, 60, n)]
    rows += [(None, "en"), ("no language", None), ("", "de"), ("12345", "xx")]
    return language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3))


def test_languages_of_unseen_texts(spark, languages):
    expected = {"Through the LIGHT, though!": "en", "Schöne Straßen": "de", "天気が良い日": "ja", "本" * 70_000: "ja", "the und und nicht ohne": "de"}
    odd = [None, "", "  ", "123 !?", "×"]  # no letters
    docs = spark.createDataFrame([(t, "clash", 5) for t in [*expected, *odd, *expected]], "text string, lang_pred string, lang_score int")
    found = language_id.with_language(docs, languages).collect()
    assert [r["lang_pred"] for r in found] == [*expected.values(), *["und"] * len(odd), *expected.values()]
    assert all(0 <= r["lang_score"] <= 1 for r in found)


def test_language_probabilities_add_up(languages):
    """After any context, the code lengths of all 256 bytes belong to probabilities that sum to one, but for the space."""
    for context in (b"", b"t", b"th", b"thr", b"stra", b"qqqq", "天".encode()):
        inside = languages.code_lengths([context])[0] if context else 0
        bits = languages.code_lengths([context + bytes([b]) for b in range(256) if b != 0x20])
        total = np.exp2(inside - bits).sum(axis=0)
        assert (total <= 1 + 1e-4).all() and (total > 0.95).all()


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = language_id.fit_languages(docs)
    assert language_id.with_language(docs, model).first()["lang_pred"] == "und"
    assert language_id.with_language(docs.limit(0), model).collect() == []


def test_word_counts_take_whole_runs(spark):
    texts = ["Éclairs ÉCLAIRS éclairs", None, "", "short words onlyonce", "abcdefg1abcdefg", "ABCDEFG", "x" * 30_000, "x" * 30_000 + " "]
    found = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert {r["word"]: r["n"] for r in found.collect()} == {"Éclairs": 2, "abcdefg": 3, "x" * 30_000: 2}


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé"), size)) for size in rng.integers(1, 9, 400)} | {"z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1499}
    n = {w: int(10 ** rng.integers(0, 5)) for w in sorted(words)}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)).collect()
    assert Counter(tuple(r) for r in found) == Counter((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)
    assert max(n[r["root"]] // r["n"] for r in found) >= 1000


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
