"""Climate summaries over station-days: records, seasons, gaps, anomalies and a next-day forecast.

Most of them start from :func:`daily_values`, which counts a station and day once
however often it was delivered. It needs one shuffle on (station, day), keys that
hold a handful of rows each. Later groups have at most one row per calendar day of
a station, so no group grows with the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date as Day

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.functions.parse import UNKNOWN_STATION, measure_value, observation_date

#: Width of a grid cell in degrees.
CELL_DEGREES = 5
#: Share of the product of variances that a determinant must exceed for a fit to be unique.
LEAST_DETERMINANT = 1e-10


def known_days(readings: DataFrame) -> DataFrame:
    """The readings of known stations that have an existing day, with that ``date``."""
    dated = readings.where(F.col("station") != UNKNOWN_STATION).withColumn("date", observation_date())
    return dated.where(F.col("date").isNotNull())


def daily_values(dated: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """One row per ``station, date`` with each of ``values`` from the deliveries with the latest ``loaded_at``.

    Where several rows are the latest, the largest value counts; it is NULL when
    none of them has one.
    """
    typed = dated.select("station", "date", "loaded_at", *[v.alias(f"_{name}") for name, v in values.items()])
    latest = [F.max(F.struct("loaded_at", f"_{name}"))[f"_{name}"].alias(name) for name in values]
    return typed.groupBy("station", "date").agg(*latest)


def month_summary(days: DataFrame) -> DataFrame:
    """Per station, year and month: days, mean, highest and lowest temperature, and precipitation."""
    return days.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temp").alias("temp_mean"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.count("prcp").alias("prcp_days"),
        F.sum("prcp").alias("prcp_total"),
    )


def snow_seasons(days: DataFrame) -> DataFrame:
    """Per station and winter (July to June, named by its first year): first, last and number of days with ``sndp`` above zero."""
    snow_day = F.when(F.col("sndp") > 0, F.col("date"))
    return days.groupBy("station", F.year(F.add_months("date", -6)).alias("winter")).agg(
        F.min(snow_day).alias("first_snow_day"), F.max(snow_day).alias("last_snow_day"), F.count(snow_day).alias("snow_days")
    )


def reporting_gaps(dated: DataFrame) -> DataFrame:
    """Every run of days without a report between two reports of a station: ``station, gap_start, gap_end, days``."""
    following = F.lead("date").over(Window.partitionBy("station").orderBy("date"))
    reported = dated.select("station", "date").distinct().withColumn("_next", following)
    missing = (F.date_diff("_next", "date") - 1).cast("long")
    return reported.where(missing > 0).select(
        "station", F.date_add("date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), missing.alias("days")
    )


def station_records(dated: DataFrame, highest: Mapping[str, Column], lowest: Mapping[str, Column]) -> DataFrame:
    """Each station's extreme value per record name, with the first day that reached it: ``station, record, value, date``.

    A record that no value of the station counts for has no row.
    """
    signed = {**highest, **{name: -value for name, value in lowest.items()}}
    best = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("value"), (-F.unix_date("date")).alias("day")))).alias(name)
        for name in signed
    ]
    rows = [
        F.struct(
            F.lit(name).alias("record"),
            (-F.col(name)["value"] if name in lowest else F.col(name)["value"]).alias("value"),
            F.date_from_unix_date(-F.col(name)["day"]).alias("date"),
        )
        for name in signed
    ]
    per_station = daily_values(dated, signed).groupBy("station").agg(*best)
    return per_station.select("station", F.inline(F.array(*rows))).where(F.col("value").isNotNull())


def station_catalogue(readings: DataFrame, numbers: Sequence[str] = ("latitude", "longitude", "elevation")) -> DataFrame:
    """One row per known station: its ``name`` and ``numbers``, each from the latest row that has it.

    Ties go to the smallest name or number. Blank names and unreadable numbers
    count as missing.
    """
    name = F.when(F.col("name").rlike(r"\S"), F.col("name")).alias("name")
    known = readings.where(F.col("station") != UNKNOWN_STATION)
    typed = known.select("station", "loaded_at", name, *[measure_value(n).alias(n) for n in numbers])
    names = ["name", *numbers]
    versions = typed.groupBy("station", "loaded_at").agg(*[F.min(n).alias(n) for n in names])
    return versions.groupBy("station").agg(
        *[F.max_by(n, F.when(F.col(n).isNotNull(), F.col("loaded_at"))).alias(n) for n in names]
    )


def area_weighted_anomaly(dated: DataFrame, temp: Column) -> DataFrame:
    """Monthly temperature anomaly of all stations, weighted by area: ``year, month, series, cells, anomaly``.

    A series is a station in one grid cell. Its anomaly is a month's mean less the
    average of its means for that calendar month, of which there must be two. Cells
    average their series and weigh by the cosine of their middle latitude. Of a
    day's rows only the latest count; those without a position are then left out.
    """
    lat, lon = measure_value("latitude"), measure_value("longitude")
    placed = (lat >= -90) & (lat < 90) & (lon >= -180) & (lon < 180)
    rows = dated.select(
        "station",
        "date",
        "loaded_at",
        F.when(placed, F.floor(lat / CELL_DEGREES)).alias("row"),
        F.when(placed, F.floor(lon / CELL_DEGREES)).alias("col"),
        temp.alias("temp"),
    )
    newest = F.max("latest.loaded_at").over(Window.partitionBy("station", "date"))
    days = (
        rows.groupBy("station", "date", "row", "col")
        .agg(F.max(F.struct("loaded_at", "temp")).alias("latest"))
        .withColumn("_newest", newest)
        .where((F.col("latest.loaded_at") == F.col("_newest")) & F.col("row").isNotNull())
    )
    series = ["station", "row", "col", "month"]
    months = (
        days.groupBy("station", "row", "col", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.avg("latest.temp").alias("mean"))
        .where(F.col("mean").isNotNull())
    )
    usual = Window.partitionBy(*series)
    anomalies = (
        months.withColumn("_years", F.count(F.lit(1)).over(usual))
        .withColumn("anomaly", F.col("mean") - F.avg("mean").over(usual))
        .where(F.col("_years") >= 2)
    )
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    cells = anomalies.groupBy("year", "month", "row", "col").agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("series"))
    return cells.groupBy("year", "month").agg(
        F.sum("series").alias("series"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("anomaly"),
    )


def _determinant(m: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def next_day_forecast(days: DataFrame, last_training_day: Day, target: str = "temp", others: Sequence[str] = ("dewp", "wdsp")) -> DataFrame:
    """Least-squares forecast of the next day's ``target`` from the day's ``target`` and two ``others``, in one row.

    Pairs whose next day is at most ``last_training_day`` fit the line, the rest
    measure it (``rmse``) against assuming no change (``no_change_rmse``). One
    aggregate of means and covariances gives both: the error of a line follows from
    the covariances of the pairs it is tested on.
    """
    following = Window.partitionBy("station").orderBy("date")
    inputs = [target, *others]
    pairs = (
        days.select("date", *inputs, F.lead("date").over(following).alias("next_date"), F.lead(target).over(following).alias("next"))
        .where(F.col("next_date") == F.date_add("date", 1))
        .dropna(subset=[*inputs, "next"])
    )
    training = F.col("next_date") <= F.lit(last_training_day)
    names = [*inputs, "next"]
    aggregates = [F.avg(F.when(~training, F.pow(F.col("next") - F.col(target), F.lit(2.0)))).alias("no_change")]
    for part, chosen in (("train", training), ("test", ~training)):
        aggregates.append(F.count(F.when(chosen, 1)).alias(f"n_{part}"))
        aggregates += [F.avg(F.when(chosen, F.col(a))).alias(f"{part}_{a}") for a in names]
        aggregates += [
            F.covar_pop(F.when(chosen, F.col(a)), F.col(b)).alias(f"{part}_{a}_{b}") for i, a in enumerate(names) for b in names[i:]
        ]

    def covariance(part: str, a: str, b: str) -> Column:
        a, b = sorted((a, b), key=names.index)
        return F.col(f"{part}_{a}_{b}")

    matrix = [[covariance("train", a, b) for b in inputs] for a in inputs]
    scale = covariance("train", inputs[0], inputs[0]) * covariance("train", inputs[1], inputs[1]) * covariance("train", inputs[2], inputs[2])
    fitted = pairs.agg(*aggregates).withColumn("_det", _determinant(matrix)).withColumn("_unique", F.col("_det") > LEAST_DETERMINANT * scale)
    slopes = {}
    for k, name in enumerate(inputs):
        replaced = [[covariance("train", a, "next") if j == k else m for j, m in enumerate(row)] for a, row in zip(inputs, matrix)]
        slopes[f"{name}_coef"] = F.when(F.col("_unique"), _determinant(replaced) / F.col("_det"))
    fitted = fitted.withColumns(slopes)
    slope = {name: F.col(f"{name}_coef") for name in inputs}
    fitted = fitted.withColumn("intercept", F.col("train_next") - sum((slope[a] * F.col(f"train_{a}") for a in inputs), F.lit(0.0)))
    bias = F.col("test_next") - F.col("intercept") - sum((slope[a] * F.col(f"test_{a}") for a in inputs), F.lit(0.0))
    spread = covariance("test", "next", "next")
    for a in inputs:
        spread = spread - 2 * slope[a] * covariance("test", a, "next")
        for b in inputs:
            spread = spread + slope[a] * slope[b] * covariance("test", a, b)
    squared = F.when(spread < 0, 0.0).otherwise(spread) + bias * bias
    return fitted.select(
        "n_train", "n_test", "intercept", *slopes, F.sqrt(squared).alias("rmse"), F.sqrt("no_change").alias("no_change_rmse")
    )
