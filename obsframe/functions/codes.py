"""No-reading codes.

The archive writes "no reading" as a numeric code per measure (``9999.9`` for
temperatures, ``999.9`` for wind speeds, ...), listed in a small table
``measure_codes(measure, missing_code, unit, meaning)`` with one row per
measure column. Codes are compared as numbers, so ``9999.90`` equals
``9999.9``.

The code table is a dimension of the schema, not of the data: it has one row
per measure column and does not grow with the readings. It is read once into
a dictionary and the codes enter the plans as literals, so Spark folds them
into the generated code of the scan and nothing joins with the readings.
:func:`load_codes` reads only the rows of the schema's own measures, which keeps
it so.
"""

from __future__ import annotations

import math
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.parse import DECIMAL_PATTERN, MEASURES


def _as_number(text: str | None) -> float | None:
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.match(DECIMAL_PATTERN.replace(r"\z", r"\Z"), t):
        return None
    try:
        value = float(Decimal(t))
    except InvalidOperation:
        return None
    return value if math.isfinite(value) else None


def load_codes(codes: DataFrame) -> dict[str, float | None]:
    """Measure name -> numeric no-reading code (``None`` when its code is not a number)."""
    rows = codes.where(F.col("measure").isin(*MEASURES)).select("measure", "missing_code").distinct().collect()
    return {r["measure"]: _as_number(r["missing_code"]) for r in rows}


def without_code(value: Column, code: float | None) -> Column:
    """``value`` with the no-reading code turned into NULL (unchanged when there is no code)."""
    if code is None:
        return value
    return F.when(value != F.lit(code), value)
