"""Station coverage, weather events and data plausibility, over the merged current readings.

Both jobs first merge deliveries and corrections into the current rows per
station and day (:func:`obsframe.operators.quality.latest_per_station_day`),
so a corrected day counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.codes import load_codes
from obsframe.functions.parse import READING_COLUMNS, UNKNOWN_STATION, measure_value, observation_date
from obsframe.operators.quality import latest_per_station_day
from obsframe.operators.typed import measure_columns
from obsframe.plans.common import codes, readings

# Weather events of the six FRSHTT digits, in digit order.
EVENTS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

FLAGS_PATTERN = r"^[01]{6}\z"


def _merged(spark: SparkSession, root: str) -> DataFrame:
    dated = readings(spark, root).select(*READING_COLUMNS).withColumn("date", observation_date())
    return latest_per_station_day(dated.where(F.col("date").isNotNull()))


def station_days_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per known station and year: days reported, first and last day, days with a real mean temperature.

    The unknown station id stands for many stations and is left out. A day
    counts once even when its latest delivery has several rows.
    """
    merged = _merged(spark, root).where(F.col("station") != UNKNOWN_STATION)
    typed = merged.select("station", "date", *measure_columns(["temp"], codes(spark, root)))
    return typed.groupBy("station", F.year("date").alias("year")).agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct(F.when(F.col("temp").isNotNull(), F.col("date"))).alias("temp_days"),
    )


def weather_events_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per year and month: station-days with readable event flags, and how many had each event.

    The flags are the six 0/1 digits of ``frshtt`` (fog, rain, snow, hail,
    thunder, tornado); rows whose flags are not six such digits are left out.
    The unknown station id is left out too. A day whose latest delivery has
    several rows counts once, with every event that one of them has.
    """
    flags = F.trim("frshtt")
    known = _merged(spark, root).where(flags.rlike(FLAGS_PATTERN) & (F.col("station") != UNKNOWN_STATION))
    days = known.groupBy("station", "date").agg(
        *[F.max(F.substring(flags, i + 1, 1)).alias(name) for i, name in enumerate(EVENTS)]
    )
    counts = [F.count(F.when(F.col(name) == "1", 1)).alias(name) for name in EVENTS]
    return days.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("station_days"), *counts
    )


def temperature_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility of the temperatures per station and year, codes removed.

    Among merged current readings with mean, maximum and minimum present:
    ``checked`` rows, and how many have the maximum below the mean, the
    minimum above the mean, or the minimum above the maximum. The unknown
    station id counts as one station here.
    """
    typed = _merged(spark, root).select(
        "station", "date", *measure_columns(["temp", "max_temp", "min_temp"], codes(spark, root))
    )
    complete = typed.where(F.col("temp").isNotNull() & F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull())
    return complete.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("max_temp") < F.col("temp"), 1)).alias("max_below_mean"),
        F.count(F.when(F.col("min_temp") > F.col("temp"), 1)).alias("min_above_mean"),
        F.count(F.when(F.col("min_temp") > F.col("max_temp"), 1)).alias("min_above_max"),
    )


def precipitation_flags_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per year and precipitation flag: readings, no-reading codes, real amounts and their total.

    The flag is the one-letter ``prcp_attributes`` trimmed of spaces (empty
    text when blank or missing). ``codes`` counts amounts equal to the
    precipitation no-reading code, ``amounts`` the other readable numbers,
    ``unreadable`` the rest (NULL, empty or junk); ``total`` sums the amounts.
    """
    code = load_codes(codes(spark, root)).get("prcp")
    value = measure_value("prcp")
    is_code = (value == F.lit(code)) if code is not None else F.lit(False)
    merged = _merged(spark, root).select(
        F.year("date").alias("year"),
        F.coalesce(F.trim("prcp_attributes"), F.lit("")).alias("flag"),
        F.when(value.isNotNull() & is_code, 1).alias("_code"),
        F.when(value.isNotNull() & ~is_code, value).alias("_amount"),
    )
    return merged.groupBy("year", "flag").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("_code").alias("codes"),
        F.count("_amount").alias("amounts"),
        (F.count(F.lit(1)) - F.count("_code") - F.count("_amount")).alias("unreadable"),
        F.sum("_amount").alias("total"),
    )
