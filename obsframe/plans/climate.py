"""Climate jobs: station summaries, records and gaps, a global anomaly and a next-day forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.parse import observation_date
from obsframe.operators import climate
from obsframe.operators.typed import measure_columns
from obsframe.plans.common import codes, readings

#: Pairs up to this day fit the forecast, later ones test it.
LAST_TRAINING_DAY = date(1935, 12, 31)


def _values(spark: SparkSession, root: str, *measures: str) -> dict[str, Column]:
    """Each measure as a number without its no-reading code."""
    return dict(zip(measures, measure_columns(measures, codes(spark, root))))


def _days(spark: SparkSession, root: str, *measures: str) -> DataFrame:
    return climate.daily_values(climate.known_days(readings(spark, root)), _values(spark, root, *measures))


def station_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """The monthly climate of every known station: temperatures and precipitation."""
    return climate.month_summary(_days(spark, root, "temp", "max_temp", "min_temp", "prcp"))


def snow_season_by_station(spark: SparkSession, root: str) -> DataFrame:
    """First, last and number of days with snow on the ground, per known station and winter."""
    return climate.snow_seasons(_days(spark, root, "sndp"))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of days for which a known station sent no report."""
    return climate.reporting_gaps(climate.known_days(readings(spark, root)))


def station_records(spark: SparkSession, root: str) -> DataFrame:
    """Record heat, cold, precipitation and gust of every known station, with the day first reached."""
    value = _values(spark, root, "max_temp", "min_temp", "prcp", "gust")
    return climate.station_records(
        climate.known_days(readings(spark, root)),
        highest={"heat": value["max_temp"], "precipitation": value["prcp"], "gust": value["gust"]},
        lowest={"cold": value["min_temp"]},
    )


def station_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The known stations with their current name and position."""
    return climate.station_catalogue(readings(spark, root))


def dew_point_depression_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of temperature minus dew point per year and month, over all readings that have both.

    Readings without an existing day form one row with NULL year and month.
    """
    day = observation_date().alias("date")
    typed = readings(spark, root).select(day, *_values(spark, root, "temp", "dewp").values())
    depression = F.col("temp") - F.col("dewp")
    return (
        typed.where(depression.isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(depression).alias("mean"), F.stddev_samp(depression).alias("stddev"))
    )


def global_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted monthly temperature anomaly, each station against its own long-term means."""
    return climate.area_weighted_anomaly(climate.known_days(readings(spark, root)), _values(spark, root, "temp")["temp"])


def next_day_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of the next day's temperature from today's readings, and its error on later years."""
    return climate.next_day_forecast(_days(spark, root, "temp", "dewp", "wdsp"), LAST_TRAINING_DAY)
