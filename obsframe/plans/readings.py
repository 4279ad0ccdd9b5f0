"""Analyses of the daily readings: statistics, means, distributions and fits.

Every job reads ``daily_readings`` (and ``measure_codes`` where no-reading
codes are removed) from the archive folder. Measures are read as numbers with
:func:`obsframe.functions.measure_value`; dates with
:func:`obsframe.functions.observation_date`. Unless a job removes codes, a
numeric code such as ``9999.9`` counts as a real value, as in the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.parse import MEASURES, measure_value, observation_date
from obsframe.operators import distribution as dist
from obsframe.operators import regression as reg
from obsframe.operators import summary
from obsframe.operators.quality import latest_per_station_day
from obsframe.operators.selection import Interval, Selection, parse_year_interval
from obsframe.operators.typed import measure_columns, numeric_measures
from obsframe.plans.common import codes, readings

# --- Descriptive statistics -------------------------------------------------


def describe_all(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of mean temperature over all readings: one row."""
    return summary.describe(readings(spark, root), measure_value("temp"))


def describe_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of dew point per calendar year; undated rows form a NULL year."""
    return summary.describe(readings(spark, root), measure_value("dewp"), observation_date(), "year")


def describe_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of mean temperature per (year, month), chronological."""
    return summary.describe(readings(spark, root), measure_value("temp"), observation_date(), "year_month")


def column_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean wind speed over all readings."""
    return summary.column_mean(readings(spark, root), measure_value("wdsp"))


def column_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of sea-level pressure over all readings."""
    return summary.column_stddev(readings(spark, root), measure_value("slp"))


def describe_interval_dmy(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of daily maximum temperature from 15 June to 14 September 1933."""
    sel = _selection(spark, root).set_interval("15/06/1933-14/09/1933")
    return summary.describe(sel.frame(), measure_value("max_temp"))


def interval_describe_report(spark: SparkSession, root: str) -> DataFrame:
    """Set the interval 1929-1930 and describe mean temperature per year."""
    sel = _selection(spark, root).set_interval("1929-1930")
    return summary.describe(sel.frame(), measure_value("temp"), observation_date(), "year")


def _typed(spark: SparkSession, root: str, with_codes: bool, dated: bool) -> DataFrame:
    """Date, year, month and the twelve measures as doubles (codes removed when asked)."""
    t = numeric_measures(readings(spark, root), MEASURES, codes(spark, root) if with_codes else None, keep=())
    if dated:
        t = t.where(F.col("date").isNotNull())
    return t.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def describe_all_measures_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per (measure, year) for all twelve measures, codes removed; undated rows form a NULL year."""
    t = _typed(spark, root, with_codes=True, dated=False)
    return summary.describe_measures(t, MEASURES, ["year"], codes(spark, root))


def describe_by_year_month_clean(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature statistics over merged readings (one current row per station-day), codes removed."""
    r = readings(spark, root).withColumn("date", observation_date()).where(F.col("date").isNotNull())
    kept = latest_per_station_day(r)
    typed = kept.select("date", *measure_columns(["temp"], codes(spark, root)))
    return summary.describe(typed, "temp", "date", "year_month")


# --- Selections -------------------------------------------------------------


def _selection(spark: SparkSession, root: str) -> Selection:
    return Selection(readings(spark, root), observation_date(), raw_text="obs_date")


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings from 1 February to 31 March 1931, both days inclusive."""
    return _selection(spark, root).narrow("1931-02-01", "1931-03-31").frame()


def filter_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the years 1930 to 1932."""
    return _selection(spark, root).set_interval("1930-1932").frame()


def filter_dmy_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings from 1 January 1929 to 3 March 1930, given day first."""
    return _selection(spark, root).set_interval("01/01/1929-03/03/1930").frame()


def interval_narrow(spark: SparkSession, root: str) -> DataFrame:
    """The interval 1930-1932 narrowed by 1931-06-01..1933-01-31: rows in both."""
    return _selection(spark, root).set_interval("1930-1932").narrow("1931-06-01", "1933-01-31").frame()


def interval_reset(spark: SparkSession, root: str) -> DataFrame:
    """Set the interval 1930-1932, then reset it: every reading again."""
    return _selection(spark, root).set_interval("1930-1932").reset().frame()


# --- Typed columns and sorting ----------------------------------------------


def numeric_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its date and the twelve measures as doubles (codes kept)."""
    return numeric_measures(readings(spark, root))


def numeric_measures_with_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its date and the twelve measures as doubles, codes turned into NULL."""
    return numeric_measures(readings(spark, root), codes=codes(spark, root))


def sorted_measure(spark: SparkSession, root: str) -> DataFrame:
    """All mean temperatures in ascending numeric order, NULLs first (a distributed range sort).

    Equal values may come in any order, so a hash of the reading's station,
    day and arrival time breaks ties in the sort key: the range partitioner
    can then split a value (or NULL) that many readings share over several
    tasks, while the scan still reads only four columns.
    """
    r = readings(spark, root)
    tie = F.xxhash64("station", "obs_date", "loaded_at")
    keyed = r.select(measure_value("temp").alias("value"), tie.alias("_tie"))
    return keyed.orderBy(F.col("value").asc_nulls_first(), "_tie").select("value")


def column_range(spark: SparkSession, root: str) -> DataFrame:
    """Numeric minimum and maximum of mean temperature."""
    return summary.column_range(readings(spark, root), measure_value("temp"))


def column_range_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum and maximum of every measure, codes excluded."""
    t = _typed(spark, root, with_codes=True, dated=False)
    return summary.range_measures(t, MEASURES, codes(spark, root))


# --- Mean series --------------------------------------------------------------


def mean_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Trend series: mean temperature per year."""
    return summary.mean_series(readings(spark, root), measure_value("temp"), observation_date(), "year")


def mean_by_month_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile: mean temperature per month of year, all years pooled."""
    return summary.mean_series(readings(spark, root), measure_value("temp"), observation_date(), "month_of_year")


def mean_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Both mean series of temperature in one table: ``grain, period, mean``."""
    r = readings(spark, root).select(observation_date().alias("date"), measure_value("temp").alias("v"))
    by_year = r.groupBy(F.year("date").alias("period")).agg(F.avg("v").alias("mean"))
    by_month = r.groupBy(F.month("date").alias("period")).agg(F.avg("v").alias("mean"))
    return by_year.select(F.lit("year").alias("grain"), "period", "mean").unionByName(
        by_month.select(F.lit("month").alias("grain"), "period", "mean")
    )


def _interval(spark: SparkSession, root: str, *measures: str) -> DataFrame:
    """Date and measures, codes removed, of the readings from 1 January 1929 to 3 March 1930."""
    inside = _selection(spark, root).set_interval("01/01/1929-03/03/1930").frame()
    return inside.select(observation_date().alias("date"), *measure_columns(list(measures), codes(spark, root)))


def interval_mean_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trend and seasonal profile of temperature inside an interval: ``grain, period, mean``."""
    rows = _interval(spark, root, "temp")
    series = [("year", F.year("date")), ("month", F.month("date"))]
    year, month = (
        rows.groupBy(period.alias("period")).agg(F.avg("temp").alias("mean")).select(F.lit(grain).alias("grain"), "period", "mean")
        for grain, period in series
    )
    return year.unionByName(month)


def interval_histogram(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of temperature inside an interval."""
    return dist.histogram(_interval(spark, root, "temp"), "temp", 50)


def interval_prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """Fit of temperature on visibility inside an interval, line ends and the prediction at visibility 2."""
    return reg.prediction_report(_interval(spark, root, "temp", "visib"), F.col("temp"), F.col("visib"), 2.0)


def mean_by_year_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """Yearly value count and mean of every measure, codes removed, dated readings."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return summary.mean_measures(t, MEASURES, ["year"], codes(spark, root))


def mean_by_month_of_year_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile of every measure, codes removed, years pooled."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return summary.mean_measures(t, MEASURES, ["month"], codes(spark, root))


def monthly_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each (year, month) mean temperature against that month's pooled mean, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return summary.monthly_anomaly(t, "temp", "date")


def yearly_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each measure's yearly mean against the year, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=True)
    yearly = summary.mean_measures(t, MEASURES, ["year"], codes(spark, root))
    listed = codes(spark, root).select("measure").distinct()
    return listed.join(reg.trend_fit(yearly, ["measure"]), "measure", "left").fillna(0, ["years"])


# --- Distributions ----------------------------------------------------------------


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of mean temperature from its minimum to its maximum."""
    return dist.histogram(readings(spark, root), measure_value("temp"), 50)


def histogram_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of every measure with its own bounds, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=False)
    long = t.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES]))
    )
    listed = long.join(F.broadcast(codes(spark, root).select("measure")), "measure", "left_semi")
    return dist.histogram_by(listed, ["measure"], "v", 50, broadcast_bounds=True)


def histogram_by_year(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of mean temperature per year, bounds per year, codes removed.

    Years come from four-digit dates, so the per-year bounds table is small
    and broadcast.
    """
    t = _typed(spark, root, with_codes=True, dated=True)
    return dist.histogram_by(t, ["year"], "temp", 50, broadcast_bounds=True)


def scatter_grid(spark: SparkSession, root: str) -> DataFrame:
    """50 x 50 density grid of dew point against temperature from the same rows."""
    r = readings(spark, root)
    return dist.scatter_grid(r, measure_value("temp"), measure_value("dewp"), 50)


def scatter_grid_clean(spark: SparkSession, root: str) -> DataFrame:
    """The density grid of dew point against temperature with codes removed."""
    t = _typed(spark, root, with_codes=True, dated=False)
    return dist.scatter_grid(t, "temp", "dewp", 50)


def quantile_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Quantile-quantile curve of temperature and dew point at p = 0, 0.01, ..., 1."""
    r = readings(spark, root)
    return dist.quantile_pairs_by(r, [], measure_value("temp"), measure_value("dewp"), 100)


def quantile_pairs_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The quantile-quantile curve per year, codes removed, dated readings."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return dist.quantile_pairs_by(t, ["year"], "temp", "dewp", 100)


def approx_quartiles_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of temperature per (year, month), codes removed."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return dist.approx_quartiles_by(t, ["year", "month"], "temp")


def approx_distinct_stations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct reporting stations per year (the unknown id counts once)."""
    r = readings(spark, root).select("station", F.year(observation_date()).alias("year")).where(
        F.col("year").isNotNull()
    )
    return dist.approx_distinct_by(r, ["year"], "station").withColumnRenamed("distinct", "stations")


# --- Least-squares fits -----------------------------------------------------------------


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Dew point fitted on temperature: ``n, intercept, slope``."""
    return reg.ols_fit(readings(spark, root), measure_value("dewp"), measure_value("temp"))


def ols_predict(spark: SparkSession, root: str) -> DataFrame:
    """Temperature predicted from visibility 2 with the fitted line."""
    return reg.ols_predict(readings(spark, root), measure_value("temp"), measure_value("visib"), 2.0)


def ols_line(spark: SparkSession, root: str) -> DataFrame:
    """The dew-point-on-temperature line at the smallest and largest temperature."""
    return reg.ols_line(readings(spark, root), measure_value("dewp"), measure_value("temp"))


def prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """Fit of temperature on visibility, line ends and the prediction at visibility 2."""
    return reg.prediction_report(readings(spark, root), measure_value("temp"), measure_value("visib"), 2.0)


def ols_fit_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Fits for all 144 ordered pairs of measures, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=False)
    listed = codes(spark, root).select("measure")
    fits = reg.ols_fit_pairs(t, MEASURES)
    kept = fits.join(F.broadcast(listed.withColumnRenamed("measure", "y_measure")), "y_measure", "left_semi").join(
        F.broadcast(listed.withColumnRenamed("measure", "x_measure")), "x_measure", "left_semi"
    )
    return kept.select(*fits.columns)


def ols_fit_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Dew point fitted on temperature per year, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=True)
    return reg.ols_fit_by(t, ["year"], "dewp", "temp")


def ols_predict_table(spark: SparkSession, root: str) -> DataFrame:
    """Temperature predicted for every distinct visibility present, one fit over all rows, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=False)
    return reg.predict_values(t, "temp", "visib")


def impute_missing_by_ols(spark: SparkSession, root: str) -> DataFrame:
    """Missing dew points filled from temperature with a line fitted on complete readings, codes removed."""
    r = readings(spark, root)
    t = r.select("station", "obs_date", "loaded_at", *measure_columns(["temp", "dewp"], codes(spark, root)))
    return reg.impute_by_fit(t, "dewp", "temp", ["station", "obs_date", "loaded_at"])


def ols_holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """Dew point on temperature fitted over 1929-1935 and scored on 1936-1937, codes removed."""
    t = _typed(spark, root, with_codes=True, dated=True)
    train = parse_year_interval("1929-1935")
    test = parse_year_interval("1936-1937")
    return reg.holdout_error(t, "dewp", "temp", "date", Interval(train.begin, train.end), test)
