"""Every stage of the corpus pipeline on rows with missing and repeated values; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from obsframe.llm import near_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 40) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdegilmnorstu"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, a fifth of them with an invented insult."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _text(i) + (" grumblor" if i % 5 == 0 else ""), "en", "s", 1) for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


ODD = [
    (1, _text(1001), "en", "s", 1), (1, _text(1001), "en", "s", 1), (1, _text(1002), None, None, None), (None, _text(1003), "de", "s", 1),
    (None, _text(1003), "de", "s", 1), (None, _text(1004), "de", None, 1), (5, None, None, "t", None), (6, "", "en", "t", 0), (7, _text(1001) + " more", "en", "s", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


def _texts(df) -> Counter:
    return Counter(r.text for r in df.collect())


def test_toxic_documents_go(spark, folder, odd):
    insult = spark.createDataFrame([(None, _text(1005) + " grumblor", None, None, None)], SCHEMA)
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(odd).unionByName(insult)
    clean = Counter({t: n for t, n in _texts(docs).items() if "grumblor" not in (t or "")})
    assert _texts(pipeline.drop_toxic(spark, docs, folder)) == clean


def test_one_row_of_each_text_stays(spark, folder, odd):
    kept = _texts(pipeline.drop_copies(spark, odd, folder))
    assert sorted(kept.values()) == [1] * 6 and {t or "" for t in kept} == {r[1] or "" for r in ODD}


def test_one_row_of_each_group_of_near_copies_stays(spark, folder, odd):
    kept = _texts(pipeline.drop_near_copies(spark, odd, folder))
    assert kept[_text(1001)] + kept[_text(1001) + " more"] == 1
    assert [kept[t] for t in (_text(1002), _text(1003), _text(1004), None, "")] == [1] * 5


def test_sampled_rows_are_passed_on_whole(spark, folder, odd):
    kept = pipeline.mix_sources(spark, odd, folder)
    assert kept.columns == odd.columns and not Counter(map(tuple, kept.collect())) - Counter(ODD)


def test_all_rows_are_packed(spark, folder, odd):
    assert Counter(r.doc_id for r in pipeline.pack_sequences(spark, odd, folder).collect()) == Counter(r[0] for r in ODD)


def test_stages_take_empty_tables(spark, folder, odd):
    for name, stage in pipeline.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0, name


def test_short_texts_share_a_bucket():
    """Sets of four and three shingles, three of them in common; plain bands would miss about ten of these pairs."""
    shingles = np.random.default_rng(1).integers(0, 2**63, (100_000, 4), dtype=np.uint64)
    bands = near_dedup.BANDS * near_dedup.MORE_BANDS
    lost = 0
    for part in np.split(shingles, 10):
        long, short = (near_dedup._signatures(part[:, :n].ravel(), np.full(len(part), n), bands) for n in (4, 3))
        lost += int((long != short).all(axis=1).sum())
    assert lost == 0
