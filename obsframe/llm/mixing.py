"""Sampling documents so that sources, languages and topics get target shares of the tokens.

Iterative proportional fitting: the tokens of every cell (a combination of the
dimensions) are scaled to the target of each dimension in turn until all
hold together. The scale of a cell is the probability of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.sources.scratch import stored

#: Part of all tokens to keep.
KEEP = 0.8
#: Targets are the present shares to this power, made to sum to one: below 1 lifts small values.
FLATTEN = 0.8
#: Largest relative difference between the tokens kept of a value and its target.
TOLERANCE = 0.004
#: Most rounds; targets that exclude each other would go on forever. Some rounds are run before their result is stored and checked.
ROUNDS, UNCHECKED = 60, 4
#: Where rounds gain little, as with many probabilities held at 1, a step goes further than its own dimension asks, by this power.
STRIDE = 1.6


def _same(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``names``, where NULL equals NULL; keeps the left side's columns of those names."""
    right = right.select(*[F.col(c).alias(f"_right_{c}") if c in names else F.col(c) for c in right.columns])
    on = reduce(Column.__and__, [left[n].eqNullSafe(right[f"_right_{n}"]) for n in names])
    return left.join(right, on, how).drop(*[f"_right_{n}" for n in names])


def _level(values: DataFrame, amount: float) -> float:
    """The number by which shares become tokens, so that all values together have ``amount`` and none more than there is of it."""
    level = 0.0
    while True:
        full = F.col("share") * F.lit(level) >= F.col("_has")
        held, free = values.agg(F.sum(F.when(full, F.col("_has")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("share")))).first()
        higher = (amount - held) / free if free else level
        if higher <= level * (1 + 1e-9):  # nothing more is full
            return level
        level = higher


def keep_probabilities(
    cells: DataFrame,
    dimensions: Sequence[str],
    keep: float = KEEP,
    flatten: float = FLATTEN,
    shares: Mapping[str, DataFrame] | None = None,
    tolerance: float = TOLERANCE,
    rounds: int = ROUNDS,
) -> DataFrame:
    """``cells`` (dimensions and ``tokens``) with ``probability``, 0 to 1.

    ``shares`` may give a table ``(dimension, share)`` for a dimension; others
    get their present shares to the power ``flatten``. What a value lacks to
    its target is shared out among the others, so that all dimensions ask for
    the same number of tokens. Rounds end when all targets are met within
    ``tolerance``. NULL is a value like others.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    current = cells.withColumn("probability", F.lit(float(keep)))
    for name in dimensions:
        values = cells.groupBy(name).agg(F.sum("tokens").alias("_has"))
        if shares and name in shares:
            values = _same(values, shares[name].select(name, F.col("share").cast("double")), [name], "left").fillna(0.0, ["share"])
        else:
            values = values.withColumn("share", F.pow(F.col("_has") / F.lit(float(max(total, 1))), F.lit(flatten)))
        values = stored(values, "values")
        level = _level(values, keep * total)
        target = F.least(F.col("_has"), F.col("share") * F.lit(level)).alias(f"_target_{name}")
        current = _same(current, values.select(name, target), [name])
    current = stored(current, "cells")
    stride, last = 1.0, float("inf")
    for _ in range(0, rounds if total else 0, UNCHECKED):
        for _ in range(UNCHECKED):
            off = F.lit(0.0)
            for name in dimensions:
                # A window holds the cells of one value: one row for each combination, however many documents it has.
                kept = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(name))
                current = current.withColumn("_ratio", F.when(kept > 0, F.col(f"_target_{name}") / kept).otherwise(1.0))
                current = current.withColumn("_off", F.greatest(off, F.abs(F.col("_ratio") - 1)))
                current = current.withColumn("probability", F.least(F.lit(1.0), F.col("probability") * F.pow("_ratio", F.lit(stride))))
                off = F.col("_off")
        current = stored(current, "cells")
        most = current.agg(F.max("_off")).first()[0]
        if most <= tolerance:
            break
        stride, last = STRIDE if most > last / 4 else 1.0, most
    return current.select(*cells.columns, "probability")


def mixed_sample(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    doc_id: str = "doc_id",
    seed: int = 1,
    **options,
) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``, by target shares of ``dimensions``.

    ``tokens`` weighs a document. Whether a document is sampled depends on its
    id and the seed only, so reruns and repeated rows agree. NULLs in a
    dimension form a value of their own, NULL weights count as nothing, a NULL
    id is an id like others. All columns are passed on, but for earlier ones
    of the two names; an empty table gives an empty one.
    """
    names = {f"_dim_{n}": c for n, c in dimensions.items()}
    keyed = docs.drop("probability", "sampled").withColumns(names)
    cells = stored(keyed.groupBy(*names).agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("tokens")), "cells")
    shares = options.pop("shares", None)
    if shares:
        options["shares"] = {f"_dim_{n}": t.withColumnRenamed(n, f"_dim_{n}") for n, t in shares.items()}
    rates = keep_probabilities(cells, list(names), **options).drop("tokens")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(float(1 << 53))
    return _same(keyed, rates, list(names)).withColumn("sampled", draw < F.col("probability")).drop(*names)
