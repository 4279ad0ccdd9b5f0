"""The corpus operators against brute-force versions on small tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from obsframe.llm import (
    exact_dedup,
    language_model,
    licenses,
    mixing,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    substring_dedup,
    toxicity,
)
from obsframe.llm.text import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, node string"
SPACES = "\x20\x09-\x0d"


def _words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abdegilmnorstu"), rng.integers(2, 8))) for _ in range(n)]


def _texts() -> list[str | None]:
    base = _words(1, 200)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 150)]
    far = " ".join(_words(2, 300))
    return [
        None, "", "  \t\n", "one", "One\n", "two words", "two  words", " ".join(base), " ".join(base), *near,
        " ".join(base[:120]), far, far.replace(" ", "\n"), "é " * 3000, "long" * 30_000, " ".join(_words(3, 20_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None, "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_word_hashes_follow_words_only():
    hashes, counts = word_hashes([b"Ab c\td", None, b"c ab", "é".encode() * 3])
    assert counts.tolist() == [3, 0, 2, 1] and hashes[0] == hashes[4] and hashes[1] == hashes[3]


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(0, 2**64, 3000, dtype=np.uint64) for _ in range(2))
    b[:500] = a[:500]
    parts = [f for x in (a, b) for _, f in exact_dedup.QuotientFilter.of(x).parts(7)]
    merged = exact_dedup.QuotientFilter.merged(parts)
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == Counter(a.tolist() + b.tolist())


def test_exact_duplicates(docs):
    same: dict[str, list[int]] = {}
    for i, t in enumerate(_texts()):
        same.setdefault(re.sub(f"[{SPACES}]+", " ", t or ""), []).append(i)
    expected = {i: (g[0], len(g), i == g[0]) for g in same.values() for i in g}
    rows = exact_dedup.duplicate_texts(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected and len(rows) == len(expected)


def test_near_duplicates(docs):
    sets = {}
    for i, t in enumerate(_texts()):
        w = re.findall(f"[^{SPACES}]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    part[a] = part[b] = min(part[a], part[b])
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), part[i]) for i in sets}


def test_links_beside_the_first_document_are_found(spark):
    """b and c are each too far from a, but near each other; d joins a."""
    a = _words(9, 120)
    b = [*a[:96], *_words(10, 24)]
    c = [*b[:110], *_words(11, 10)]
    texts = [a, b, c, [*a[:118], "x", "y"]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0}


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(packing.token_pieces(docs, capacity=256), capacity=256).collect()
    ids: dict[int, dict[int, bytes]] = {}
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        ids.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(_texts()):
        found = np.frombuffer(b"".join(b for _, b in sorted(ids[i].items())), "<u4").tolist()
        assert found == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for spans in places.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 256
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_packing_takes_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": [1], "bytes": [batch.nbytes]})

    before = spark.conf.getAll
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r.bytes for r in packing.pack(texts.mapInArrow(sizes, "length long, bytes long")).collect()]
    assert sum(found) > 30_000_000 and max(found) < 1.1 * packing.BATCH_BYTES
    assert spark.conf.getAll == before


def test_toxicity_restores_and_scores(spark):
    words = _words(4, 400)
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, " ".join([*rng.choice(words, 30), *(["grumblor"] if toxic else [])]), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")), toxicity.corpus_spelling(labelled))
    assert model.spelling.letters.restored("grumb10r") == "grumblor"
    asked = ["x grumbblor y", "x ggrummblooor y", "x grumblor y", "x grumb10r y", "so g r u m b l o r it is", "clean words here", "", None]
    got = toxicity.with_toxicity(spark.createDataFrame([(t, "old") for t in asked], "text string, toxicity string"), model)
    scores = [r.toxicity for r in got.collect()]
    assert min(scores[:5]) >= toxicity.THRESHOLD > max(scores[5:])
    # Invented spellings of the invented word above.
    hidden = ["x $nag! y", "so g r u m b 1 0 r it is", "so a g r u m b l o r it", "g r u m b l 0 r.", "x grumb|o+ y"]
    assert model.separated(b"a g r u m b 1 0 r") == ["a", "grumblor"]
    got = toxicity.with_toxicity(spark.createDataFrame([(t,) for t in hidden], "text string"), model)
    assert [r.toxicity >= toxicity.THRESHOLD for r in got.collect()] == [False, True, True, True, True]
    edges = toxicity.LetterModel.of(Counter({p: 9 for w in ("stupid", "idiot", "ass") for p in map("".join, zip(" " + w, w + " "))}))
    assert [w in toxicity._readings(s, edges) for s, w in ((b"$tupid", "stupid"), (b"!diot,", "idiot"), (b"a$$", "ass"))] == [True] * 3
    assert toxicity.with_toxicity(labelled.limit(0), toxicity.fit_toxicity(labelled.limit(0), toxicity.corpus_spelling(labelled.limit(0)))).count() == 0


def test_mixture_reaches_its_targets(spark):
    cells = [("a", "en", 700.0), ("a", "de", 100.0), ("b", "en", 100.0), (None, "de", 100.0)]
    df = spark.createDataFrame(cells, "source string, lang string, tokens double")
    shares = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")
    rows = mixing.keep_probabilities(df, ["source", "lang"], keep=0.2, shares={"lang": shares}, rounds=20).collect()
    kept = Counter()
    for r in rows:
        assert 0 <= r.probability <= 1
        kept[r.lang] += r.tokens * r.probability
    assert kept["en"] == pytest.approx(100, rel=0.02) and kept["de"] == pytest.approx(100, rel=0.02)


def test_mixture_shares_out_what_small_values_lack(spark):
    """With the default settings, small values keep all they have, the others fill up, and the sample follows the probabilities."""
    rng = np.random.default_rng(6)
    rows = [
        (i if i % 50 else None, ["a", "b", None, "c"][min(3, rng.geometric(0.6) - 1)], ["en", "de", "fr"][min(2, rng.geometric(0.7) - 1)], float(rng.integers(1, 9)))
        for i in range(20_000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens double").withColumn("sampled", F.lit("clash"))
    mixed = mixing.mixed_sample(df, {"source": F.col("source"), "lang": F.col("lang")}, F.col("tokens"))
    rates = {(r.source, r.lang): r.probability for r in mixed.select("source", "lang", "probability").distinct().collect()}
    total = sum(r[3] for r in rows)
    for at, place in ((1, 0), (2, 1)):
        has, kept = Counter(), Counter()
        for r in rows:
            has[r[at]] += r[3]
            kept[r[at]] += r[3] * rates[r[1], r[2]]
        share = {v: (n / total) ** mixing.FLATTEN for v, n in has.items()}
        level = next(x for x in np.linspace(0, 3 * total, 300_000) if sum(min(has[v], s * x) for v, s in share.items()) >= mixing.KEEP * total)
        for v in has:
            assert kept[v] == pytest.approx(min(has[v], share[v] * level), rel=0.005), (place, v)
    by_rate = mixed.filter("doc_id IS NOT NULL").groupBy("probability").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("sampled").cast("int")).alias("share"))
    assert mixed.count() == len(rows) and all(abs(r.share - r.probability) < 4 * (0.25 / r.n) ** 0.5 for r in by_rate.collect())


def test_personal_data_spans():
    text = "mail a@b@c.de, 4539 1488 0343 6467 or 4539 1488 0343 6468; ip 10.0.0.256 1.2.3.4, +1 (234) 555-0199. IBAN DE89370400440532013000"
    got = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert got == [
        ("email", "b@c.de"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (234) 555-0199"),
        ("iban", "DE89370400440532013000"),
    ]


def test_certain_kinds_follow_their_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(re.sub("[^0-9]", "", s)) <= 19 and personal_data.luhn(re.sub("[^0-9]", "", s)),
        "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15,
    }
    rng = np.random.default_rng(3)
    pieces = [*"0123456789", *"0123456789", "00", "255", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "%", "é", "4539148803436467", "\n"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 60))) for _ in range(20_000)] + ["0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1", "a@" * 5000]
    for text in texts:
        wanted = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if len(m.group()) > 1000 and k == "card" or checks[k](m.group()[-4000:])]
        found = [(s.kind, s.start, s.end) for s in personal_data.find_spans(text) if s.kind in personal_data.CERTAIN]
        assert found == [w for w in wanted if w[0] != "card" or w[2] - w[1] < 1000], text[:100]


def test_token_ids_equal_the_tokenizer():
    tokenizer = packing._WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(7)
    letters = [*"abcXYZ", "İ", "I\u0307", "é", "ẞ", "Σ", "ß", "日", "\u0301", "Ⅷ", "٣", "½", *".,!?:;%$&*#'_-", "'s", "'re", "0", "12", "😀", "\u00a0", "<|", "|>"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(20_000)]
    texts += ["BİRLİĞİ,", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "x<|endoftext|>y"]
    for text, wanted in zip(texts, tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(packing.word_ids(tokenizer, text.encode()), "<u4").tolist() == wanted.ids, text


def test_every_operator_takes_empty_and_odd_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_texts(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0
    assert language_model.text_log_probabilities(none, F.lit(True)).count() == 0
    assert licenses.with_licenses(none).count() == personal_data.with_personal_data(none).count() == 0
    assert mixing.mixed_sample(none, {"source": F.col("source")}, F.lit(1)).count() == 0
    assert personal_data.with_personal_data(docs).count() == licenses.with_licenses(docs).count() == len(_texts())


def test_repeated_passages_are_cut_once(spark):
    passage = " ".join(f"{' '.join(_words(k, 9))}." for k in range(20, 27))
    texts = [f"Start here. {passage} Ends.", f"Other words {passage} Then more.", "Short. Clean. Text.", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in substring_dedup.without_repeats(df).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[3].text is None
    assert len(rows[1].removed) == 1 and len(rows[1].text) < len(texts[1]) - 0.7 * len(passage)


def test_repeated_passages_without_sentence_ends_are_cut(spark):
    passage, around = _words(30, 50), [_words(k, 40) for k in range(31, 35)]
    one = " ".join(passage) + "."
    short = " ".join(f"{' '.join(_words(k, 8))}." for k in range(40, 47))
    texts = [
        " ".join(around[0] + passage + around[1]),
        " ".join(around[2] + passage + around[3]),
        f"Before it. {one} After it.",
        f"Start here. {short} {' '.join(around[0][::-1])}",
        f"Other words. {short} {' '.join(around[1][::-1])}",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in substring_dedup.without_repeats(df).collect()}
    assert rows[0].text == texts[0] and rows[3].text == texts[3]
    for i in (1, 2):
        assert len(texts[i].split()) - len(rows[i].text.split()) >= 20
    assert set(" ".join(around[2] + around[3]).split()) <= set(rows[1].text.split())
    assert rows[4].text == texts[4].replace(short + " ", "")


@pytest.mark.parametrize("fan_out", [64, 3])
def test_log_probabilities_match_a_count_of_all_words(docs, monkeypatch, fan_out):
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    train = {i for i in range(len(_texts())) if zlib.crc32(str(i).encode()) % 7 != 2}
    tokens = {i: [*re.findall(f"[^{SPACES}]+", (t or "").lower()), None] for i, t in enumerate(_texts())}
    count = Counter(w for i in train for w in tokens[i])
    pairs = Counter(p for i in train for p in zip(["", *tokens[i]], tokens[i]))
    total, prior = sum(count.values()), language_model.PRIOR_WORDS
    size = sum(len((t or "").encode()) for t in _texts())
    rows = language_model.text_log_probabilities(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, block_bytes=size // 14).collect()
    assert len(rows) == len(_texts())
    for r in rows:
        base = score = 0.0
        for before, word in zip(["", *tokens[r.doc_id]], tokens[r.doc_id]):
            root = (count[word] + 1) / (total + len(count) + 1)
            base += log10(root)
            score += log10((pairs[before, word] + prior * root) / ((count[before] if before else len(train)) + prior))
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.n_tokens == len(tokens[r.doc_id])
        assert r.score == pytest.approx(score)


def test_licence_templates_and_phrases(spark):
    texts = ["x\nReleased under the MIT License.\ny", "This work is licensed under the GNU General Public License, version 3.", "no", None]
    rows = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(p.label, p.word) for p in rows[0].licenses.phrases] == [("mit", 2)]
    assert [b.label for b in rows[1].licenses.blocks] == ["gpl-3"] and not rows[2].licenses.blocks and not rows[3].licenses.n_words


def test_licence_notices_run_across_lines(spark):
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation."
    )
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    gap = " ".join(_words(50, 30))
    scattered = f" {gap} ".join("you may not use this file except in with the".split())
    texts = [f"\n\n{gpl}\n{gap}\n{gpl}", bsd, scattered]
    rows = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(b.label, b.line, b.containment) for b in r.licenses.blocks] for r in rows] == [
        [("gpl", 2, 1.0), ("gpl", 6, 1.0)], [("bsd", 0, 1.0)], []
    ]


def test_licences_are_told_apart(spark):
    lesser = "modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License"
    notices = {
        "Released under the BSD License.": ["bsd"],
        "released under the Apache License": ["apache"],
        "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2"],
        "This text is licensed under CC BY 4.0.": ["cc-by"],
        "licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "Licensed under a Creative Commons Attribution-ShareAlike license": ["cc-by-sa"],
        "licensed under the GNU General Public License, version 2": ["gpl-2"],
        "licensed under the GNU Lesser General Public License version 3": ["lgpl-3"],
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989": ["gpl-2"],
        "Apache License\nVersion 2.0, January 2004\nhttp": ["apache-2"],
        lesser: ["lgpl-2.1"],
        "released under the Some Other License": [],
        "released under the terms by a friend of the general": [],
    }
    rows = licenses.with_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.text: sorted({b.label for b in r.licenses.blocks}) for r in rows} == notices


def test_licence_blocks_equal_a_search_of_all_windows(spark):
    rng = np.random.default_rng(12)
    pool = sorted({w for notices in licenses.TEMPLATES.values() for _, text in notices for w in licenses.words_of(text)})
    bodies = [licenses.words_of(text) for notices in licenses.TEMPLATES.values() for _, text in notices]
    ordered = licenses.ordered_templates(spark.createDataFrame([("gnu license",)], "text string"), licenses.TEMPLATES, 0.8)
    found = 0
    for _ in range(300):
        words = list(rng.choice(pool, 10)) + bodies[rng.integers(len(bodies))] + list(rng.choice(pool, 10))
        words = [bytes(w) for w in words if rng.random() > 0.1]
        for t in ordered:
            hits = [i for i, w in enumerate(words) if w in t.prefix]
            windows = [set(words[i : i + t.span]) for i in range(len(words))]
            shares = [len(w & set(t.words)) / len(t.words) for w in windows if t.names <= w and len(w & set(t.words)) >= 0.8 * len(t.words) - 1e-9]
            got = t.places(words, hits)
            assert bool(got) == bool(shares) and max([s for _, s in got], default=0) == pytest.approx(max(shares, default=0))
            found += bool(got)
    assert found > 200


def test_nearest_vectors_against_all_pairs(spark):
    x = np.random.default_rng(8).normal(size=(400, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [0.0] * 32), (940, [None] * 32), (960, [float("nan")] * 32)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    near = x @ x.T
    np.fill_diagonal(near, -9)
    hits = sum(len(set(np.lexsort((np.arange(400), -near[q]))[:10]) & set(v)) for q, v in got.items())
    assert sorted(got) == list(range(0, 400, 20)) and hits >= 0.9 * 200


def test_few_and_tied_vectors_are_all_found(spark):
    """Whole numbers in few places: most products are equal, and some vectors repeat."""
    x = np.random.default_rng(9).integers(-1, 2, (600, 8)).astype(float)
    x[0] = 1
    for n in (1, 2, 11, 21, 600):
        df = spark.createDataFrame([(i, v.tolist(), i) for i, v in enumerate(x[:n])] * 2, "vec_id long, embedding array<double>, node long")
        rows = neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0, probed=1.0 if n == 600 else neighbours.PROBED).collect()
        got: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        use = [i for i in range(n) if x[i].any()]
        for q in [i for i in use if i % 20 == 0]:
            near = sorted((-float(x[i] @ x[q]), i) for i in use if i != q)[:20]
            assert got.get(q, []) == [(i, -s) for s, i in near], (n, q)
    assert neighbours.nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_requests_of_many_blocks_are_exchanged_once(spark, monkeypatch):
    """Storing them costs their size on disk again, and a second exchange of the texts."""
    df = spark.createDataFrame([(i, " ".join(_words(i, 20))) for i in range(300)], "doc_id long, text string")
    kept = []
    monkeypatch.setattr(language_model, "stored", lambda rows, name: kept.append(name) or rows)
    size = df.agg(F.sum(F.length("text"))).first()[0]
    assert language_model.text_log_probabilities(df, F.lit(True), block_bytes=size // 80).count() == 300
    assert not kept
