"""What a station's past tells about it: extremes to expect, climate zone, trend, breaks and heat waves.

All functions take the table of :func:`obsframe.operators.climate.daily_values`
or one made from it: one row per station and day. So a station has at most 366
rows a year, and windows and lists per station are bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649
#: Yearly maxima that a fit needs.
LEAST_YEARS = 5
#: Months with an anomaly that a search for breaks needs.
LEAST_MONTHS = 24
#: Share of the usual values that a hot day exceeds, in tenths, and the days of a heat wave.
HOT_TENTHS, LEAST_HOT_DAYS = 9, 3


def return_levels(days: DataFrame, measures: Sequence[str], years: Sequence[int] = (10, 50)) -> DataFrame:
    """The value that each measure exceeds once in so many ``years``: ``station, measure, years, location, scale, level_<T>``.

    Fits a Gumbel distribution to the largest value of every year by L-moments:
    the mean, and half the mean difference of two maxima.
    """
    yearly = days.groupBy("station", F.year("date").alias("year")).agg(*[F.max(m).alias(m) for m in measures])
    maxima = yearly.select("station", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])))
    group = Window.partitionBy("station", "measure")
    rank, n = F.row_number().over(group.orderBy("x")), F.count(F.lit(1)).over(group)
    fitted = (
        maxima.where(F.col("x").isNotNull())
        .withColumn("weighted", (2 * rank - n - 1) * F.col("x"))
        .groupBy("station", "measure")
        .agg(F.count(F.lit(1)).alias("years"), F.avg("x").alias("mean"), F.sum("weighted").alias("l"))
        .where(F.col("years") >= LEAST_YEARS)
        .withColumn("scale", F.col("l") / (F.col("years") * (F.col("years") - 1)) / math.log(2))
        .withColumn("location", F.col("mean") - EULER_GAMMA * F.col("scale"))
    )
    levels = [(F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / t))).alias(f"level_{t}") for t in years]
    return fitted.select("station", "measure", "years", "location", "scale", *levels)


def climate_zones(days: DataFrame) -> DataFrame:
    """Main climate zone after Koeppen of stations with temperature (F) and precipitation (inches) in all calendar months.

    ``station, temp, coldest, warmest, prcp, zone`` in degrees Celsius and
    millimetres a year. Zone ``B`` is dry, ``E`` polar, ``A`` tropical, ``C``
    temperate and ``D`` continental.
    """
    length = F.when(F.col("month") == 2, 28).when(F.col("month").isin(4, 6, 9, 11), 30).otherwise(31)
    months = (
        days.groupBy("station", F.month("date").alias("month"))
        .agg(((F.avg("temp") - 32) * 5 / 9).alias("t"), F.avg("prcp").alias("inches"))
        .where(F.col("t").isNotNull() & F.col("inches").isNotNull())
        .withColumn("p", F.col("inches") * 25.4 * length)
    )
    northern = F.col("month").between(4, 9)

    def half(value: str, april: bool) -> Column:
        return F.sum(F.when(northern if april else ~northern, F.col(value)).otherwise(0.0))

    summer_prcp = F.when(half("t", True) >= half("t", False), half("p", True)).otherwise(half("p", False))
    stations = (
        months.groupBy("station")
        .agg(
            F.avg("t").alias("temp"),
            F.min("t").alias("coldest"),
            F.max("t").alias("warmest"),
            F.sum("p").alias("prcp"),
            summer_prcp.alias("summer"),
            F.count(F.lit(1)).alias("months"),
        )
        .where(F.col("months") == 12)
    )
    share = F.try_divide("summer", "prcp")
    needed = 20 * F.col("temp") + F.when(share >= 0.7, 280).when(share <= 0.3, 0).otherwise(140)
    zone = (
        F.when((F.col("prcp") == 0) | (F.col("prcp") < needed), "B")
        .when(F.col("warmest") < 10, "E")
        .when(F.col("coldest") >= 18, "A")
        .when(F.col("coldest") > 0, "C")
        .otherwise("D")
    )
    return stations.select("station", "temp", "coldest", "warmest", "prcp", zone.alias("zone"))


def month_means(days: DataFrame, measure: str) -> DataFrame:
    """``station, year, month, mean`` of the months with a value."""
    means = days.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg(measure).alias("mean"))
    return means.where(F.col("mean").isNotNull())


def robust_trends(days: DataFrame, measure: str) -> DataFrame:
    """Theil-Sen slope a year and seasonal Mann-Kendall ``z``: ``station, pairs, slope, z``.

    Compares the means of the same calendar month in every two years. Outliers
    move neither the median slope nor the number of rising and falling pairs much.
    """
    mean = F.round("mean", 6)
    series = (
        month_means(days, measure)
        .groupBy("station", "month")
        .agg(F.collect_list(F.struct("year", mean.alias("mean"))).alias("years"))
        .withColumn("n", F.size("years").cast("double"))
    )
    variance = series.groupBy("station").agg(F.sum(F.col("n") * (F.col("n") - 1) * (2 * F.col("n") + 5) / 18).alias("variance"))
    pairs = series.select("station", "years", F.explode("years").alias("a")).select(
        "station", "a", F.explode(F.filter("years", lambda y: y["year"] > F.col("a.year"))).alias("b")
    )
    rise = F.col("b.mean") - F.col("a.mean")
    slopes = pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("pairs"), F.median(rise / (F.col("b.year") - F.col("a.year"))).alias("slope"), F.sum(F.signum(rise)).alias("s")
    )
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return slopes.join(variance, "station").select("station", "pairs", "slope", z.alias("z"))


def break_points(days: DataFrame, measure: str) -> DataFrame:
    """The month from which on a station's anomalies lie at another level: ``station, months, statistic, break_month, shift``.

    Every split of the series is weighed by the difference of the means before
    and after it and by how many months each has; running sums give both.
    """
    usual = Window.partitionBy("station", "month")
    anomalies = (
        month_means(days, measure)
        .withColumn("years", F.count(F.lit(1)).over(usual))
        .withColumn("anomaly", F.col("mean") - F.avg("mean").over(usual))
        .where(F.col("years") >= 2)
    )
    station = Window.partitionBy("station")
    in_time = station.orderBy("year", "month")
    k, n = F.col("k"), F.col("months")
    splits = anomalies.select(
        "station",
        F.row_number().over(in_time).alias("k"),
        F.count(F.lit(1)).over(station).alias("months"),
        F.sum("anomaly").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.sum("anomaly").over(station).alias("total"),
        F.stddev_samp("anomaly").over(station).alias("s"),
        F.lead(F.make_date("year", "month", F.lit(1))).over(in_time).alias("break_month"),
    ).where((n >= LEAST_MONTHS) & (F.col("s") > 0) & (k < n))
    shift = (F.col("total") - F.col("before")) / (n - k) - F.col("before") / k
    weighed = splits.withColumn("shift", shift).withColumn("statistic", k * (n - k) * F.col("shift") * F.col("shift") / (n * F.col("s") * F.col("s")))
    best = F.max(F.struct("statistic", (-k).alias("first"), "months", "break_month", "shift")).alias("best")
    return weighed.groupBy("station").agg(best).select("station", "best.months", "best.statistic", "best.break_month", "best.shift")


def heat_waves(days: DataFrame, measure: str, around: int = 7) -> DataFrame:
    """Runs of days hotter than usual for the station and time of year: ``station, first_day, last_day, days, peak``.

    A day is compared with the values of all years from ``around`` calendar
    days before it to as many after it. Each value stands in two calendars, of
    common and of leap years, and a day is looked up in that of its own year; so
    29 February counts exactly for the days that it is near to.
    """
    values = days.where(F.col(measure).isNotNull()).select("station", "date", F.col(measure).alias("value"))
    leap = F.dayofyear(F.make_date(F.year("date"), F.lit(12), F.lit(31))) == 366
    in_leap = F.dayofyear("date") + F.when(~leap & (F.month("date") > 2), 1).otherwise(0)
    in_common = F.when((F.month("date") == 2) & (F.dayofmonth("date") == 29), None).otherwise(in_leap - F.when(in_leap > 60, 1).otherwise(0))
    # Days near the turn of the year also stand beyond it.
    places = F.array(*[
        F.struct(F.lit(size).alias("calendar"), (place + turn * size).alias("place"), (own & F.lit(turn == 0)).alias("asked"))
        for size, place, own in ((366, in_leap, leap), (365, in_common, ~leap))
        for turn in (-1, 0, 1)
    ])
    near_year = F.col("place").between(1 - around, F.col("calendar") + around)
    placed = values.select("*", F.inline(places)).where(near_year)
    season = Window.partitionBy("station", "calendar").orderBy("place").rangeBetween(-around, around)
    compared = placed.withColumn("usual", F.collect_list("value").over(season)).where("asked")
    smaller = F.size(F.filter("usual", lambda x: x < F.col("value")))
    hot = compared.where(10 * smaller >= HOT_TENTHS * F.size("usual")).select("station", "date", "value")
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("station").orderBy("date")))
    return (
        hot.withColumn("run", run)
        .groupBy("station", "run")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"), F.max("value").alias("peak"))
        .where(F.col("days") >= LEAST_HOT_DAYS)
        .drop("run")
    )
