"""Typed views of the daily readings.

``readings`` are the loaded rows, all text. The operators here add the parsed
date and read the measures as doubles, optionally turning each measure's
no-reading code into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.codes import load_codes, without_code
from obsframe.functions.parse import MEASURES, measure_value, observation_date


def with_date(readings: DataFrame, date_col: str = "date", text_col: str = "obs_date") -> DataFrame:
    """Add the parsed observation date (NULL when the text is not a real ISO day)."""
    return readings.withColumn(date_col, observation_date(text_col))


def measure_columns(
    measures: Iterable[str] = MEASURES,
    codes: DataFrame | None = None,
) -> list:
    """Expressions reading each measure as a double, codes removed when ``codes`` is given."""
    table = load_codes(codes) if codes is not None else None
    out = []
    for m in measures:
        v = measure_value(m)
        if table is not None:
            v = without_code(v, table.get(m))
        out.append(v.alias(m))
    return out


def numeric_measures(
    readings: DataFrame,
    measures: Iterable[str] = MEASURES,
    codes: DataFrame | None = None,
    keep: Iterable[str] = ("station", "obs_date", "loaded_at"),
) -> DataFrame:
    """One row per reading: the ``keep`` columns, the parsed ``date`` and the measures as doubles.

    With ``codes`` (the ``measure_codes`` table), a value equal to its
    measure's no-reading code becomes NULL.
    """
    return readings.select(
        *[F.col(c) for c in keep],
        observation_date("obs_date").alias("date"),
        *measure_columns(measures, codes),
    )
