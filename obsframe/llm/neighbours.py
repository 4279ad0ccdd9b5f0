"""Approximate nearest neighbours by cross-polytope hashing.

A table turns vectors by a fast pseudo-rotation (three rounds of random signs
and a Hadamard transform) and files each under the signed axis nearest to it.
A query looks into the cells of its nearest axes in every table; all vectors
found there are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.llm.text import columns, record_batch
from obsframe.sources.scratch import stored

TABLES = 3
#: Share of a table's cells that a query looks into.
PROBED = 0.375
#: Vectors, or queries, of a cell that one task compares at a time, about.
BLOCK = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, up to scale; rows have a power of two of columns."""
    n = x.shape[1]
    step = 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def nearness(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to the signed axes of ``table``: all positive ones, then all negative ones."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    turned = reduce(lambda x, s: hadamard(x * s), signs, turned)
    return np.concatenate([turned, -turned], axis=1)


def _file(tables: int, probed: float | None):
    """Rows (dim, table, cell) of each vector: its own cell, or the nearest ``probed`` share of the cells."""
    schema = pa.schema(
        [("node", pa.int64()), ("vector", pa.binary()), ("dim", pa.int32()), ("lsh_table", pa.int32()), ("cell", pa.int32())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            rows = batch.column(1).to_pylist()
            sizes = np.array([len(r) for r in rows])
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                vectors = np.array([rows[i] for i in own], dtype=np.float64)
                packed = np.array([v.tobytes() for v in vectors], dtype=object)
                for table in range(tables):
                    near = nearness(vectors, table)
                    n = 1 if probed is None else max(1, round(probed * near.shape[1]))
                    cells = np.argsort(-near, axis=1, kind="stable")[:, :n]
                    which = np.repeat(np.arange(len(own)), n)
                    for a in range(0, len(which), 10_000):
                        part = which[a : a + 10_000]
                        yield record_batch(
                            schema,
                            node=nodes[own][part],
                            vector=packed[part].tolist(),
                            dim=np.full(len(part), dim, np.int32),
                            lsh_table=np.full(len(part), table, np.int32),
                            cell=cells.ravel()[a : a + 10_000].astype(np.int32),
                        )

    return run


def _usable(vector: Column) -> Column:
    """A vector with finite components, of which one at least is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def best_pairs(queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, node and inner product of the ``k`` best vectors of every query; ties go to the smaller node."""
    rough = queries @ vectors.T
    least = np.partition(rough, -k, axis=1)[:, -k] if k < len(vectors) else np.full(len(queries), -np.inf)
    # Equal products can differ in the last bits of a matrix product: take all that may be among the best, then add each up alike.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    q, v = np.nonzero(rough >= (least - slack)[:, None])
    score = np.concatenate([(queries[q[a : a + BLOCK]] * vectors[v[a : a + BLOCK]]).sum(axis=1) for a in range(0, len(q), BLOCK)])
    order = np.lexsort((nodes[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], nodes[v[best]], score[best]


def _nearest_classes(asked: DataFrame, classes: DataFrame, k: int, tables: int, probed: float) -> DataFrame:
    """``query, vec_id, score``: of the ``k`` + 1 classes found nearest to each class of ``asked``, all ids kept."""
    layout = "node long, vector binary, dim int, lsh_table int, cell int"
    cells = 2 * (classes.agg(F.max(F.size("vector"))).first()[0] or 1)
    vector_blocks = -(-classes.count() // (cells * BLOCK)) or 1
    query_blocks = -(-round(asked.count() * probed) // BLOCK) or 1

    def in_blocks(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, and once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("node"), F.lit(blocks).cast("long"))).withColumn(other, every)

    keys = ["dim", "lsh_table", "cell", "vector_block", "query_block"]
    filed = classes.select("node", "vector").mapInArrow(_file(tables, None), layout)
    filed = in_blocks(filed, "vector_block", vector_blocks, "query_block", query_blocks)
    probes = asked.select("node", "vector").mapInArrow(_file(tables, probed), layout)
    probes = in_blocks(probes, "query_block", query_blocks, "vector_block", vector_blocks)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            q, v = (np.stack([np.frombuffer(b, np.float64) for b in t["vector"].to_pylist()]) for t in (left, right))
            names, nodes = left["node"].to_numpy(), right["node"].to_numpy()
            for a in range(0, len(q), 256):
                at, node, score = best_pairs(q[a : a + 256], v, nodes, k + 1)
                found.append(pa.table({"query": names[a + at], "node": node, "score": score}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], t) for c, t in (("query", "i8"), ("node", "i8"), ("score", "f8"))})

    pairs = probes.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInArrow(compare, "query long, node long, score double").distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    kept = pairs.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1)
    return kept.join(classes.select("node", "ids"), "node").select("query", F.explode("ids").alias("vec_id"), "score")


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = TABLES,
    probed: float = PROBED,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Queries are the rows of ``vectors`` for which ``is_query`` (over column
    ``vec_id``) holds; candidates are all rows but the query's own. ``score`` is
    the inner product in double precision; ties go to the smaller id. NULL and
    zero vectors, those with a NULL, NaN or infinite component and rows without
    an id take no part, and only vectors of equal length are compared. Queries
    with at most ``k`` others get all of them. Hashing
    looks at directions, so vectors should have about the same norm. Rows that
    repeat an id and vector count once.
    """
    source = columns(vectors, vec_id=vec_id, vector=vector).filter(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    source = source.withColumn("vector", F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))).distinct()
    # Equal vectors are equally near to everything: their k + 1 smallest ids stand for all of them.
    first = Window.partitionBy("vector").orderBy("vec_id")
    classes = stored(
        source.withColumn("nth", F.row_number().over(first))
        .filter(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    queries = stored(
        source.filter(is_query).join(classes.select("vector", "node"), "vector").select(F.col("vec_id").alias("query_id"), "node"), "queries"
    )
    asked = classes.join(queries.select("node").distinct(), "node", "left_semi")

    nearest = stored(_nearest_classes(asked, classes, k, tables, probed), "nearest")
    # Where the cells looked into hold too few vectors, all cells are searched.
    full = nearest.groupBy("query").count().filter(F.col("count") > k).select(F.col("query").alias("node"))
    short = stored(asked.join(full, "node", "left_anti"), "short")
    if not short.isEmpty():
        rest = _nearest_classes(short, classes, k, 1, 1.0)
        nearest = nearest.join(short.select(F.col("node").alias("query")), "query", "left_anti").unionByName(rest)

    near = nearest.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(near, F.col("node") == F.col("query"))
        .select("query_id", F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )
