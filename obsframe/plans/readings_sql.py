"""DuckDB SQL stating what the readings analyses of :mod:`obsframe.plans.readings` return."""

from __future__ import annotations

from obsframe.plans.sql_parts import MEASURES, clean_value, describe, histogram, obs_date, ols, quantiles_list, value

_D = obs_date()


def _measures_long(clean: bool, extra: str = "") -> str:
    """One row per (reading, measure): ``measure, v`` plus ``extra`` columns."""
    parts = [
        f"SELECT '{m}' AS measure, {clean_value(m) if clean else value(m)} AS v{extra} FROM daily_readings"
        for m in MEASURES
    ]
    return " UNION ALL ".join(parts)


def _listed(sql: str) -> str:
    return f"SELECT * FROM ({sql}) WHERE measure IN (SELECT measure FROM measure_codes)"


DESCRIBE_ALL_SQL = describe(f"SELECT {value('temp')} AS v FROM daily_readings")

DESCRIBE_BY_YEAR_SQL = describe(
    f"SELECT year({_D})::INTEGER AS year, {value('dewp')} AS v FROM daily_readings", ("year",)
)

DESCRIBE_BY_YEAR_MONTH_SQL = describe(
    f"SELECT year({_D})::INTEGER AS year, month({_D})::INTEGER AS month, {value('temp')} AS v FROM daily_readings",
    ("year", "month"),
)

COLUMN_MEAN_SQL = f"SELECT avg({value('wdsp')}) AS mean FROM daily_readings"

COLUMN_STDDEV_SQL = f"SELECT stddev_samp({value('slp')}) AS stddev FROM daily_readings"

DESCRIBE_ALL_MEASURES_BY_YEAR_SQL = _listed(
    describe(_measures_long(True, f", year({_D})::INTEGER AS year"), ("measure", "year"))
)

DESCRIBE_BY_YEAR_MONTH_CLEAN_SQL = describe(
    f"""
    WITH r AS (SELECT DISTINCT *, {_D} AS date FROM daily_readings),
    k AS (SELECT * FROM r WHERE date IS NOT NULL AND (station = '99999999999'
            OR loaded_at = (SELECT max(loaded_at) FROM r r2 WHERE r2.station = r.station AND r2.date = r.date)))
    SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month,
      (CASE WHEN {value('temp')} = (SELECT {value('missing_code')} FROM measure_codes WHERE measure = 'temp')
        THEN NULL ELSE {value('temp')} END) AS v
    FROM k""",
    ("year", "month"),
)

DESCRIBE_INTERVAL_DMY_SQL = describe(
    f"SELECT {value('max_temp')} AS v FROM daily_readings WHERE {_D} BETWEEN DATE '1933-06-15' AND DATE '1933-09-14'"
)

INTERVAL_DESCRIBE_REPORT_SQL = describe(
    f"SELECT year({_D})::INTEGER AS year, {value('temp')} AS v FROM daily_readings "
    f"WHERE {_D} BETWEEN DATE '1929-01-01' AND DATE '1930-12-31'",
    ("year",),
)

FILTER_DATE_RANGE_SQL = f"SELECT * FROM daily_readings WHERE {_D} BETWEEN DATE '1931-02-01' AND DATE '1931-03-31'"

FILTER_YEAR_RANGE_SQL = f"SELECT * FROM daily_readings WHERE {_D} BETWEEN DATE '1930-01-01' AND DATE '1932-12-31'"

FILTER_DMY_RANGE_SQL = f"SELECT * FROM daily_readings WHERE {_D} BETWEEN DATE '1929-01-01' AND DATE '1930-03-03'"

INTERVAL_NARROW_SQL = f"SELECT * FROM daily_readings WHERE {_D} BETWEEN DATE '1931-06-01' AND DATE '1932-12-31'"

INTERVAL_RESET_SQL = "SELECT * FROM daily_readings"

NUMERIC_MEASURES_SQL = (
    f"SELECT station, obs_date, loaded_at, {_D} AS date, "
    + ", ".join(f"{value(m)} AS {m}" for m in MEASURES)
    + " FROM daily_readings"
)

NUMERIC_MEASURES_WITH_CODES_SQL = (
    f"SELECT station, obs_date, loaded_at, {_D} AS date, "
    + ", ".join(f"{clean_value(m)} AS {m}" for m in MEASURES)
    + " FROM daily_readings"
)

SORTED_MEASURE_SQL = f"SELECT {value('temp')} AS value FROM daily_readings ORDER BY value ASC NULLS FIRST"

COLUMN_RANGE_SQL = f"SELECT min({value('temp')}) AS min, max({value('temp')}) AS max FROM daily_readings"

COLUMN_RANGE_ALL_MEASURES_SQL = _listed(
    f"SELECT measure, count(v)::BIGINT AS values, min(v) AS min, max(v) AS max FROM ({_measures_long(True)}) GROUP BY measure"
)

MEAN_BY_YEAR_SQL = f"SELECT year({_D})::INTEGER AS year, avg({value('temp')}) AS mean FROM daily_readings GROUP BY 1 ORDER BY 1 NULLS FIRST"

MEAN_BY_MONTH_OF_YEAR_SQL = (
    f"SELECT month({_D})::INTEGER AS month, avg({value('temp')}) AS mean FROM daily_readings GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

MEAN_SERIES_REPORT_SQL = f"""
SELECT 'year' AS grain, year({_D})::INTEGER AS period, avg({value('temp')}) AS mean FROM daily_readings GROUP BY 2
UNION ALL
SELECT 'month' AS grain, month({_D})::INTEGER AS period, avg({value('temp')}) AS mean FROM daily_readings GROUP BY 2
"""

MEAN_BY_YEAR_ALL_MEASURES_SQL = _listed(
    f"""SELECT measure, year::INTEGER AS year, count(v)::BIGINT AS values, avg(v) AS mean
    FROM ({_measures_long(True, f", year({_D}) AS year")}) WHERE year IS NOT NULL GROUP BY measure, year"""
)

MEAN_BY_MONTH_OF_YEAR_ALL_MEASURES_SQL = _listed(
    f"""SELECT measure, month::INTEGER AS month, count(v)::BIGINT AS values, avg(v) AS mean
    FROM ({_measures_long(True, f", month({_D}) AS month")}) WHERE month IS NOT NULL GROUP BY measure, month"""
)

MONTHLY_ANOMALY_SQL = f"""
WITH t AS (SELECT year({_D})::INTEGER AS year, month({_D})::INTEGER AS month, {clean_value('temp')} AS v
           FROM daily_readings WHERE {_D} IS NOT NULL),
ym AS (SELECT year, month, avg(v) AS mean FROM t WHERE v IS NOT NULL GROUP BY year, month),
m AS (SELECT month, avg(v) AS month_mean FROM t WHERE v IS NOT NULL GROUP BY month)
SELECT year, month, mean, month_mean, mean - month_mean AS anomaly FROM ym JOIN m USING (month)
"""

YEARLY_TREND_FIT_SQL = _listed(
    f"""
WITH y AS (SELECT measure, year, avg(v) AS mean
           FROM ({_measures_long(True, f", year({_D}) AS year")}) WHERE year IS NOT NULL GROUP BY measure, year)
SELECT measure, count(mean)::BIGINT AS years,
  CASE WHEN var_pop(year::DOUBLE) FILTER (WHERE mean IS NOT NULL) > 0 THEN regr_intercept(mean, year::DOUBLE) END AS intercept,
  CASE WHEN var_pop(year::DOUBLE) FILTER (WHERE mean IS NOT NULL) > 0 THEN regr_slope(mean, year::DOUBLE) END AS slope
FROM y GROUP BY measure"""
)

HISTOGRAM_SQL = histogram(f"SELECT {value('temp')} AS v FROM daily_readings")

HISTOGRAM_ALL_MEASURES_SQL = _listed(histogram(_measures_long(True), ("measure",)))

HISTOGRAM_BY_YEAR_SQL = histogram(
    f"SELECT year({_D})::INTEGER AS year, {clean_value('temp')} AS v FROM daily_readings WHERE {_D} IS NOT NULL",
    ("year",),
)


def _scatter(x: str, y: str) -> str:
    return f"""
WITH p AS (SELECT {x} AS x, {y} AS y FROM daily_readings WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
b0 AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM p),
b AS (SELECT CASE WHEN xl = xh THEN xl - 0.5 ELSE xl END AS xlo, CASE WHEN xl = xh THEN xh + 0.5 ELSE xh END AS xhi,
             CASE WHEN yl = yh THEN yl - 0.5 ELSE yl END AS ylo, CASE WHEN yl = yh THEN yh + 0.5 ELSE yh END AS yhi FROM b0),
w AS (SELECT *, (xhi - xlo) / 50 AS xw, (yhi - ylo) / 50 AS yw FROM b),
k AS (SELECT p.x, p.y, w.*, least(floor((x - xlo) / (xhi - xlo) * 50), 49)::INTEGER AS xk0,
        least(floor((y - ylo) / (yhi - ylo) * 50), 49)::INTEGER AS yk0 FROM p, w),
k1 AS (SELECT *, CASE WHEN x < xlo + xk0 * xw THEN xk0 - 1 ELSE xk0 END AS xk1,
                 CASE WHEN y < ylo + yk0 * yw THEN yk0 - 1 ELSE yk0 END AS yk1 FROM k),
k2 AS (SELECT *, CASE WHEN xk1 < 49 AND x >= xlo + (xk1 + 1) * xw THEN xk1 + 1 ELSE xk1 END AS x_bin,
                 CASE WHEN yk1 < 49 AND y >= ylo + (yk1 + 1) * yw THEN yk1 + 1 ELSE yk1 END AS y_bin FROM k1)
SELECT x_bin::INTEGER AS x_bin, y_bin::INTEGER AS y_bin,
  ((any_value(xlo) + x_bin * any_value(xw)) + (any_value(xlo) + (x_bin + 1) * any_value(xw))) / 2 AS x_center,
  ((any_value(ylo) + y_bin * any_value(yw)) + (any_value(ylo) + (y_bin + 1) * any_value(yw))) / 2 AS y_center,
  count(*)::BIGINT AS count
FROM k2 GROUP BY x_bin, y_bin
"""


SCATTER_GRID_SQL = _scatter(value("temp"), value("dewp"))

SCATTER_GRID_CLEAN_SQL = _scatter(clean_value("temp"), clean_value("dewp"))

QUANTILE_PAIRS_SQL = f"""
WITH q AS (SELECT quantile_cont({value('temp')}, {quantiles_list()}) AS xs,
                  quantile_cont({value('dewp')}, {quantiles_list()}) AS ys FROM daily_readings)
SELECT (i / 100.0)::DOUBLE AS p, xs[i + 1]::DOUBLE AS x, ys[i + 1]::DOUBLE AS y FROM q, range(101) r(i)
"""

QUANTILE_PAIRS_BY_YEAR_SQL = f"""
WITH t AS (SELECT year({_D})::INTEGER AS year, {clean_value('temp')} AS tx, {clean_value('dewp')} AS ty
           FROM daily_readings WHERE {_D} IS NOT NULL),
q AS (SELECT year, quantile_cont(tx, {quantiles_list()}) AS xs, quantile_cont(ty, {quantiles_list()}) AS ys
      FROM t GROUP BY year)
SELECT year, (i / 100.0)::DOUBLE AS p, xs[i + 1]::DOUBLE AS x, ys[i + 1]::DOUBLE AS y FROM q, range(101) r(i)
"""

OLS_FIT_SQL = f"SELECT {ols(value('dewp'), value('temp'))} FROM daily_readings"

OLS_PREDICT_SQL = f"""
WITH f AS (SELECT {ols(value('temp'), value('visib'))} FROM daily_readings)
SELECT 2.0::DOUBLE AS x, intercept + slope * 2.0 AS predicted FROM f
"""

OLS_LINE_SQL = f"""
WITH f AS (SELECT {ols(value('dewp'), value('temp'))}, min({value('temp')}) AS x_min, max({value('temp')}) AS x_max
           FROM daily_readings)
SELECT x_min, intercept + slope * x_min AS y_at_min, x_max, intercept + slope * x_max AS y_at_max FROM f
"""

PREDICTION_REPORT_SQL = f"""
WITH f AS (SELECT {ols(value('temp'), value('visib'))}, min({value('visib')}) AS x_min, max({value('visib')}) AS x_max
           FROM daily_readings)
SELECT n, intercept, slope, x_min, intercept + slope * x_min AS y_at_min, x_max, intercept + slope * x_max AS y_at_max,
  2.0::DOUBLE AS x, intercept + slope * 2.0 AS predicted FROM f
"""

OLS_FIT_ALL_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{ym}' AS y_measure, '{xm}' AS x_measure, {ols(clean_value(ym), clean_value(xm))} FROM daily_readings "
    f"WHERE '{ym}' IN (SELECT measure FROM measure_codes) AND '{xm}' IN (SELECT measure FROM measure_codes)"
    for ym in MEASURES
    for xm in MEASURES
)

OLS_FIT_BY_YEAR_SQL = f"""
SELECT year({_D})::INTEGER AS year, {ols(clean_value('dewp'), clean_value('temp'))}
FROM daily_readings WHERE {_D} IS NOT NULL GROUP BY 1
"""

OLS_PREDICT_TABLE_SQL = f"""
WITH f AS (SELECT {ols(clean_value('temp'), clean_value('visib'))} FROM daily_readings),
x AS (SELECT DISTINCT {clean_value('visib')} AS x FROM daily_readings)
SELECT x.x, f.intercept + f.slope * x.x AS predicted FROM x, f WHERE x.x IS NOT NULL
"""

IMPUTE_MISSING_BY_OLS_SQL = f"""
WITH f AS (SELECT {ols(clean_value('dewp'), clean_value('temp'))} FROM daily_readings)
SELECT station, obs_date, loaded_at, {clean_value('temp')} AS temp, f.intercept + f.slope * {clean_value('temp')} AS dewp_filled
FROM daily_readings, f WHERE {clean_value('dewp')} IS NULL AND {clean_value('temp')} IS NOT NULL
"""

OLS_HOLDOUT_ERROR_SQL = f"""
WITH t AS (SELECT {_D} AS d, {clean_value('temp')} AS x, {clean_value('dewp')} AS y FROM daily_readings),
c AS (SELECT * FROM t WHERE x IS NOT NULL AND y IS NOT NULL AND d IS NOT NULL),
f AS (SELECT {ols('y', 'x')} FROM c WHERE d BETWEEN DATE '1929-01-01' AND DATE '1935-12-31'),
e AS (SELECT y - (f.intercept + f.slope * x) AS r FROM c, f WHERE d BETWEEN DATE '1936-01-01' AND DATE '1937-12-31')
SELECT f.n AS n_train, (SELECT count(*) FROM e)::BIGINT AS n_test, f.intercept, f.slope,
  (SELECT sqrt(avg(r * r)) FROM e) AS rmse, (SELECT avg(abs(r)) FROM e) AS mae FROM f
"""

APPROX_DISTINCT_STATIONS_EXACT_SQL = f"""
SELECT year({_D})::INTEGER AS year, count(DISTINCT station)::BIGINT AS stations
FROM daily_readings WHERE {_D} IS NOT NULL GROUP BY 1
"""
