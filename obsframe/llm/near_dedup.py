"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each random permutation of a document's 5-word shingles gives two signature
values, its minimum and its maximum, so half the permutations are needed for a
signature. Bands of the signature name buckets. Inside a bucket every
document is compared with the smallest id only; what that comparison says
about two other members is then worked out from their differences to it, so
that no link of a bucket is lost and no list of all its pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.llm.text import columns, mixed, powers, record_batch, slices, texts_of, word_hashes
from obsframe.operators.components import connected_components
from obsframe.sources.scratch import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 32
#: Values of a band: the minima and maxima of half as many permutations.
BAND_VALUES = 4

#: Texts of at most so many shingles have more bands: their minimum and maximum are often the same shingle, so a band tells less.
FEW_SHINGLES, MORE_BANDS = 16, 3

#: Slots of the filter that tells which documents have a candidate; its size does not grow with the corpus.
FILTER_SLOTS = 1 << 25

_BATCH_SHINGLES = 1 << 15


def shingle_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words (of all its words, if fewer), and their number per text."""
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    firsts = np.repeat(np.cumsum(counts) - counts, n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(np.minimum(counts, SHINGLE_WORDS), n)
    total = width.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k, factor in enumerate(powers(0xBF58476D1CE4E5B9, SHINGLE_WORDS + 1)[1:]):
        total += np.where(width > k, padded[firsts + k], np.uint64(0)) * factor
    return mixed(total), n


def _signatures(shingles: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
    """One row of ``bands`` bucket names per text; every text needs a shingle."""
    permutations = bands * BAND_VALUES // 2
    # The same permutations come first, however many there are.
    factors, shifts = np.random.default_rng(7).integers(1, 2**63, (permutations, 2), dtype=np.uint64).T
    factors = factors * np.uint64(2) + np.uint64(1)
    values = np.empty((2 * permutations, len(counts)), np.uint64)
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + _BATCH_SHINGLES)))
        part, starts = shingles[done : ends[to - 1]], ends[at:to] - counts[at:to] - done
        for k in range(permutations):
            order = part * factors[k] + shifts[k]
            values[2 * k, at:to] = np.minimum.reduceat(order, starts)
            values[2 * k + 1, at:to] = np.maximum.reduceat(order, starts)
        at = to
    names = np.empty((len(counts), bands), np.uint64)
    for b in range(bands):
        name = np.full(len(counts), b + 1, np.uint64)
        for v in values[b * BAND_VALUES : (b + 1) * BAND_VALUES]:
            name = mixed(name * np.uint64(0x9E3779B97F4A7C15) + v)
        names[:, b] = name
    return names


def _distinct(shingles: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    for part in np.split(shingles, np.cumsum(counts)[:-1]) if len(counts) else []:
        yield np.unique(part)


def _describe(bands: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = word_hashes(texts_of(batch))
            shingles, n = shingle_hashes(words, counts)
            some = n > 0
            few = some & (n <= FEW_SHINGLES)
            names = np.zeros((len(n), MORE_BANDS * bands), np.uint64)
            for chosen, number in ((some & ~few, bands), (few, MORE_BANDS * bands)):
                if chosen.any():
                    names[chosen, :number] = _signatures(shingles[np.repeat(chosen, n)], n[chosen], number)
            numbers = np.where(few, MORE_BANDS * bands, np.where(some, bands, 0))
            there = np.arange(names.shape[1]) < numbers[:, None]
            sets = list(_distinct(shingles, n))
            content = [
                np.array([len(s), s.sum(dtype=np.uint64), mixed(s * np.uint64(0x94D049BB133111EB)).sum(dtype=np.uint64)], np.uint64).tobytes()
                for s in sets
            ]
            yield record_batch(
                schema,
                doc_id=batch.column(batch.schema.get_field_index("doc_id")),
                n_shingles=[len(s) for s in sets],
                content=content,
                bands=pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(numbers))).astype(np.int32), names[there].view(np.int64)
                ),
            )

    return run


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_SLOTS).cast("long"))


def _occupied(ids: DataFrame) -> np.ndarray:
    """One flag per filter slot: whether an id of the single column falls into it."""
    slot = _slot(ids.columns[0]) + 1  # Spark's bitmaps count from one
    flags = np.zeros(FILTER_SLOTS, bool)
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    for row in maps.toLocalIterator():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        first = (row["number"] - 1) * len(bits)
        flags[first : first + len(bits)] = bits[: FILTER_SLOTS - first]
    return flags


def _sets(occupied: np.ndarray):
    """The shingle set of every document whose id falls into an occupied slot."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    packed = np.packbits(occupied)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(packed).view(bool)
        for whole in batches:
            chosen = flags[whole.column(whole.schema.get_field_index("slot")).to_numpy(zero_copy_only=False)]
            for batch in slices([whole.filter(pa.array(chosen))]):
                sets = list(_distinct(*shingle_hashes(*word_hashes(texts_of(batch)))))
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield record_batch(
                    schema,
                    node=batch.column(batch.schema.get_field_index("doc_id")),
                    shingles=pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64)),
                )

    return run


def _similar(common: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * common >= SIMILAR_PERCENT * (size_a + size_b - common)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bands: int = BANDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct 5-word shingles (A-Z
    lower-cased, words split on ASCII white space) overlap by 75 % or more of
    their union. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document. Texts of one to four words form one shingle;
    texts without words (NULL, empty, blank) are linked with nothing.

    Ids must be integers. Repeated rows of an id give a row each. A row without
    an id is linked with nothing and kept. An empty table gives no rows; other
    columns are ignored.
    """
    source = columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    described = stored(
        source.mapInArrow(_describe(bands), "doc_id long, n_shingles long, content binary, bands array<long>"), "signatures"
    )
    # Documents with the same set of shingles are one node, named by the smallest id.
    usable = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same = usable.groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = stored(described.join(same, "content", "left").drop("content"), "text-classes")
    buckets = nodes.filter("doc_id = node").select("node", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    stars = stored(
        buckets.join(hubs.select("bucket", "hub"), "bucket").filter("node != hub").select("hub", "node").distinct(), "candidates"
    )

    # Texts of documents without a candidate are left out before anything is shuffled. A slot may let others
    # through; the joins below drop them.
    wanted = stars.select("node").unionByName(stars.select(F.col("hub").alias("node")))
    slotted = source.filter("doc_id IS NOT NULL").withColumn("slot", _slot("doc_id"))
    sets = stored(slotted.mapInArrow(_sets(_occupied(wanted)), "node long, shingles array<long>"), "shingle-sets")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    compared = stored(
        stars.join(sets, "node")
        .join(hub_sets, "hub")
        .select(
            "hub",
            "node",
            F.size("shingles").alias("size"),
            F.size("hub_shingles").alias("hub_size"),
            F.array_except("shingles", "hub_shingles").alias("extra"),
            F.array_except("hub_shingles", "shingles").alias("missing"),
        ),
        "compared",
    )
    linked = compared.filter(_similar(F.col("size") - F.size("extra"), F.col("size"), F.col("hub_size")))
    first = connected_components(linked, "hub", "node")
    links = linked.select("hub", "node").unionByName(_links_beside_hubs(compared, first))
    found = connected_components(links, "hub", "node").select(F.col("node"), F.col("component"))
    return (
        nodes.join(found, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _links_beside_hubs(compared: DataFrame, components: DataFrame) -> DataFrame:
    """Links between members of one star that the links to its hub do not already join.

    For members a and b of hub h, with sets of extra and missing shingles
    against h: |a & b| = |h| - |missing a or b| + |extra in both|. Members
    linked with h are joined through it, so one of the two must not be.
    """
    part = components.select(F.col("node").alias("hub"), F.col("component").alias("hub_part"))
    member = (
        compared.join(components, "node", "left")
        .withColumn("part", F.coalesce("component", "node"))
        .join(part, "hub", "left")
        .withColumn("hub_part", F.coalesce("hub_part", "hub"))
        .select("hub", "hub_part", "node", "part", "size", "hub_size", "extra", "missing")
    )
    apart = member.filter("part != hub_part").alias("b")
    other = member.alias("a")
    c = F.col
    most = c("a.hub_size") - F.greatest(F.size("a.missing"), F.size("b.missing")) + F.least(F.size("a.extra"), F.size("b.extra"))
    common = (
        c("a.hub_size")
        - F.size("a.missing")
        - F.size("b.missing")
        + F.size(F.array_intersect("a.missing", "b.missing"))
        + F.size(F.array_intersect("a.extra", "b.extra"))
    )
    return apart.join(
        other,
        (c("a.hub") == c("b.hub"))
        & (c("a.part") != c("b.part"))
        & _similar(most, c("a.size"), c("b.size"))
        & _similar(common, c("a.size"), c("b.size")),
    ).select(c("a.node").alias("hub"), c("b.node").alias("node"))
