"""The operators with their production settings, applied to the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import (
    exact_dedup,
    fill_in_middle,
    language_id,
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
from obsframe.sources.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, 0 to ``folds`` - 1."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, spans="found")
    certain = F.filter("found", lambda s: s["kind"].isin(*personal_data.CERTAIN))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in personal_data.CERTAIN],
        F.sha2(personal_data.span_list(certain), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand in the corpus before."""
    return substring_dedup.without_repeats(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them (fold 2 of 7) is held out from training."""
    scored = language_model.text_log_probabilities(read_table(spark, root, "documents"), _fold("doc_id", 7) != 2)
    return scored.withColumn("held_out", _fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.with_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    phrases, blocks = F.col("licenses.phrases"), F.col("licenses.blocks")
    named = F.transform(phrases, lambda p: p["label"])
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["word"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.transform(blocks, lambda b: b["label"]))), ",").alias("labels"),
        F.when(F.size(phrases) > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform(blocks, lambda b: b["containment"])), F.lit(0.0)))
        .alias("score"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the held-out quarter (fold 2 of 4)."""
    labels = read_table(spark, root, "labels").filter(_fold("doc_id", 4) != 2)
    return toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels), toxicity.corpus_spelling(docs))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out to measure the model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, docs, root), score="score")
    return scored.select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each distinct text, and how many copies it has."""
    return exact_dedup.duplicate_texts(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 tokens, with a checksum of the ids."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def mixture(docs: DataFrame) -> DataFrame:
    """``docs`` with the probability and outcome of sampling them to flatter source, language and topic shares.

    Documents carry no topic, so the form of their text stands for it: tables,
    licence notices or prose. Words weigh as tokens.
    """
    text = F.coalesce("text", F.lit(""))
    topic = (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("icense")), "notice")
        .otherwise("prose")
    )
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return mixing.mixed_sample(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}, words)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document, and whether it is in the mixture."""
    docs = read_table(spark, root, "documents")
    return mixture(docs).select("doc_id", "source", "lang", "probability", "sampled")


def fill_in_middle_forms(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange nine tenths of the documents for filling in their middle; checksums of the output and of the text made back from it."""
    made = fill_in_middle.with_fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    output = F.col("fim.output")
    return made.select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text(output, F.col("fim.form")), 256).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them (fold 2 of 4) is held out to measure the model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.filter(_fold("doc_id", 4) != 2))
    found = language_id.with_language(docs.select("doc_id", "text"), model, score="score")
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
