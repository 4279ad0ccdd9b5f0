"""Long-term jobs per station: extremes to expect, climate zones, trends, breaks, heat waves, heavy rain and gapless series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsframe.operators import nearby
from obsframe.operators import station_climate as climate
from obsframe.operators.climate import daily_values, known_days
from obsframe.operators.climate import station_catalogue as catalogue
from obsframe.operators.typed import measure_columns
from obsframe.plans.common import codes, readings

#: Inches of rain from which a day counts as heavy.
HEAVY_RAIN = 1.0


def _days(spark: SparkSession, root: str, *measures: str) -> DataFrame:
    values = dict(zip(measures, measure_columns(measures, codes(spark, root))))
    return daily_values(known_days(readings(spark, root)), values)


def _places(spark: SparkSession, root: str) -> DataFrame:
    return catalogue(readings(spark, root)).select("station", "latitude", "longitude")


def extreme_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """The heat, gust and daily precipitation that each station must expect once in 10 and once in 50 years."""
    measures = ("max_temp", "gust", "prcp")
    return climate.return_levels(_days(spark, root, *measures), measures)


def station_climate_zones(spark: SparkSession, root: str) -> DataFrame:
    """The main climate zone of every station with temperature and precipitation all year round."""
    return climate.climate_zones(_days(spark, root, "temp", "prcp"))


def station_trends(spark: SparkSession, root: str) -> DataFrame:
    """Which stations grow warmer or colder, by a trend that outliers and missing months don't distort."""
    return climate.robust_trends(_days(spark, root, "temp"), "temp")


def station_break_points(spark: SparkSession, root: str) -> DataFrame:
    """The month in which a station's temperatures jump to another level, as after a move or a new instrument."""
    return climate.break_points(_days(spark, root, "temp"), "temp")


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days that are unusually hot for their station and time of year."""
    return climate.heat_waves(_days(spark, root, "max_temp"), "max_temp")


def heavy_rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-rain days of all stations, joined to one event where they are close in space and time."""
    return nearby.linked_events(_days(spark, root, "prcp"), _places(spark, root), "prcp", HEAVY_RAIN)


def gapless_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Every station's daily temperatures without gaps: missing days are estimated from the stations around."""
    return nearby.gapless_series(_days(spark, root, "temp"), _places(spark, root), "temp")
