"""Building blocks of the DuckDB reference SQL that states what the jobs return.

The reference SQL is an independent statement of each result over the same
tables (registered as views under their table names), used by the tests to
check the Spark jobs. DuckDB's ``skewness`` and ``kurtosis`` are sample
estimators, so the population moments are written out.
"""

from __future__ import annotations

MEASURES = (
    "temp", "dewp", "slp", "stp", "visib", "wdsp",
    "mxspd", "gust", "max_temp", "min_temp", "prcp", "sndp",
)


def value(col: str) -> str:
    """A measure's padded text as a double, NULL unless it is a plain decimal."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({col}) AS DOUBLE) END)"


def obs_date(col: str = "obs_date") -> str:
    """The trimmed text as a date when it is an existing YYYY-MM-DD day."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({col}) AS DATE) END)"


def code(measure: str) -> str:
    """The numeric no-reading code of a measure."""
    return f"(SELECT {value('missing_code')} FROM measure_codes WHERE measure = '{measure}')"


def clean_value(measure: str) -> str:
    """A measure as a double with its no-reading code turned into NULL."""
    return f"(CASE WHEN {value(measure)} = {code(measure)} THEN NULL ELSE {value(measure)} END)"


def describe(source: str, keys: tuple[str, ...] = ()) -> str:
    """Statistics of column ``v`` of ``source`` per ``keys``: count, mean, min, max, population
    skewness and excess kurtosis (NULL when all values are equal), sample stddev."""
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    head = "".join(f"{k}, " for k in keys)
    group = f"GROUP BY {', '.join(keys)}" if keys else ""
    return f"""
WITH t AS ({source}),
d AS (SELECT *, v - avg(v) OVER ({part}) AS dv FROM t)
SELECT {head}count(v)::BIGINT AS count, avg(v) AS mean, min(v) AS min, max(v) AS max,
  CASE WHEN max(v) > min(v) THEN avg(dv*dv*dv) / pow(avg(dv*dv), 1.5) END AS skewness,
  CASE WHEN max(v) > min(v) THEN avg(dv*dv*dv*dv) / pow(avg(dv*dv), 2) - 3 END AS kurtosis,
  stddev_samp(v) AS stddev
FROM d {group}
"""


def ols(y: str, x: str) -> str:
    """Select list of a least-squares fit over complete pairs: n, intercept, slope."""
    ok = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    return f"""count(*) FILTER (WHERE {ok})::BIGINT AS n,
  CASE WHEN var_pop({x}) FILTER (WHERE {ok}) > 0 THEN regr_intercept({y}, {x}) END AS intercept,
  CASE WHEN var_pop({x}) FILTER (WHERE {ok}) > 0 THEN regr_slope({y}, {x}) END AS slope"""


def histogram(source: str, keys: tuple[str, ...] = (), bins: int = 50) -> str:
    """Equal-width histogram of column ``v`` of ``source`` per ``keys``, all bins of groups with values."""
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM b.{k}" for k in keys) or "TRUE"
    keys_b = "".join(f"b.{k}, " for k in keys)
    keys_g = "".join(f"g.{k}, " for k in keys)
    keys_c = " AND ".join(f"c.{k} IS NOT DISTINCT FROM g.{k}" for k in keys) or "TRUE"
    group = "".join(f"{k}, " for k in keys)
    return f"""
WITH t AS (SELECT * FROM ({source}) WHERE v IS NOT NULL),
r AS (SELECT {group}min(v) AS lo0, max(v) AS hi0 FROM t {'GROUP BY ' + ', '.join(keys) if keys else ''}),
b AS (SELECT {group}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
k AS (SELECT {keys_b}t.v, b.lo, (b.hi - b.lo) / {bins} AS w,
        least(floor((t.v - b.lo) / (b.hi - b.lo) * {bins}), {bins - 1})::INTEGER AS k0 FROM t JOIN b ON {on}),
k1 AS (SELECT *, CASE WHEN v < lo + k0 * w THEN k0 - 1 ELSE k0 END AS k1 FROM k),
c AS (SELECT {group}CASE WHEN k1 < {bins - 1} AND v >= lo + (k1 + 1) * w THEN k1 + 1 ELSE k1 END AS bin,
        count(*) AS n FROM k1 GROUP BY ALL),
g AS (SELECT {keys_b}b.lo, (b.hi - b.lo) / {bins} AS w, range::INTEGER AS bin FROM b, range({bins}))
SELECT {keys_g}g.bin::INTEGER AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
  coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON {keys_c} AND c.bin = g.bin
"""


def quantiles_list(steps: int = 100) -> str:
    return "[" + ", ".join(f"{i / steps!r}" for i in range(steps + 1)) + "]"
