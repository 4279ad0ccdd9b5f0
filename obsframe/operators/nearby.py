"""Analyses that compare a station with those around it.

Stations are paired through a grid in space, not on the map: its cells are as
wide as the search distance, so all near stations stand in a cell or one that
touches it, also across the date line and around the poles.
"""

from __future__ import annotations

import math
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.operators.components import connected_components
from obsframe.sources.scratch import stored

if TYPE_CHECKING:
    import pyarrow as pa

EARTH_KM = 6371.0

#: Pairs of stations that a task compares at a time.
PAIRS_AT_ONCE = 1 << 18


def _cell_width(km: float) -> float:
    """The straight distance that belongs to ``km`` over ground, a little widened."""
    return 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9)


def _usable(places: DataFrame) -> DataFrame:
    return places.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))


def near_stations(places: DataFrame, km: float) -> DataFrame:
    """``station, other, km`` for all ordered pairs of stations nearer than ``km``, from ``station, latitude, longitude``.

    Distances are great circles. Stations without a possible position have no pairs.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cell = _cell_width(km)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    filed = _usable(places).select("station", lat.alias("lat"), lon.alias("lon"), *[F.floor(EARTH_KM * v / cell).alias(a) for a, v in axes.items()])
    asked = filed.select("station", "lat", "lon", *axes)
    for axis in axes:
        asked = asked.select(*[c for c in asked.columns if c != axis], F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])).alias(axis))
    others = filed.select(F.col("station").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), *axes)
    half = F.pow(F.sin((F.col("other_lat") - F.col("lat")) / 2), F.lit(2.0)) + F.cos("lat") * F.cos("other_lat") * F.pow(
        F.sin((F.col("other_lon") - F.col("lon")) / 2), F.lit(2.0)
    )
    distance = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    pairs = asked.join(others, list(axes)).where(F.col("station") != F.col("other"))
    return pairs.select("station", "other", distance.alias("km")).where(F.col("km") < km)


def _departures_around(km: float):
    """For the missing and the reported values of one day: the mean departure around each missing one.

    Only sums leave the function, never pairs of stations. Both sides are filed
    by cell, and each cell is compared with those around it, a block at a time.
    """
    width = _cell_width(km)
    side = 2 * math.ceil(EARTH_KM / width) + 4

    def estimate(missing: pa.Table, reported: pa.Table) -> pa.Table:
        import numpy as np
        import pyarrow as pa

        def filed(table):
            points = np.column_stack([table[axis].to_numpy().astype(float) for axis in "xyz"]) * EARTH_KM
            cells = np.floor(np.nan_to_num(points) / width).astype(np.int64) + side // 2
            cells = (cells[:, 0] * side + cells[:, 1]) * side + cells[:, 2]
            order = np.argsort(cells, kind="stable")
            return order, points[order], cells[order]

        order, asked, asked_cells = filed(missing)
        other_order, others, other_cells = filed(reported)
        departures = reported["departure"].to_numpy()[other_order]
        total, weights = np.zeros(len(asked)), np.zeros(len(asked))
        cells, starts = np.unique(asked_cells, return_index=True)
        # Cells that differ by one step in z follow each other, so nine runs hold all near stations.
        columns = cells[:, None] + np.array([(x * side + y) * side for x in (-1, 0, 1) for y in (-1, 0, 1)])
        firsts, lasts = np.searchsorted(other_cells, columns - 1), np.searchsorted(other_cells, columns + 1, side="right")
        for start, end, first, last in zip(starts, [*starts[1:], len(asked)], firsts, lasts):
            near = np.concatenate([np.arange(a, b) for a, b in zip(first, last)])
            for left in range(0, len(near), PAIRS_AT_ONCE):
                some = near[left : left + PAIRS_AT_ONCE]
                rows = PAIRS_AT_ONCE // len(some)
                for top in range(start, end, rows):
                    block = slice(top, min(top + rows, end))
                    square = sum((asked[block, axis, None] - others[some, axis]) ** 2 for axis in range(3))
                    distance = 2 * EARTH_KM * np.arcsin(np.minimum(np.sqrt(square) / (2 * EARTH_KM), 1.0))
                    weight = np.where(distance < km, 1 - distance / km, 0.0)
                    total[block] += weight @ departures[some]
                    weights[block] += weight.sum(axis=1)
        found = np.divide(total, weights, out=np.zeros(len(asked)), where=weights > 0)
        columns = [missing["station"].take(pa.array(order)), missing["date"].take(pa.array(order)), pa.array(found, mask=~(weights > 0))]
        return pa.table(columns, names=["station", "date", "departure"])

    return estimate


def gapless_series(days: DataFrame, places: DataFrame, measure: str, km: float = 1200.0) -> DataFrame:
    """``station, date, measured, <measure>`` for every day from a station's first to its last value.

    A missing day gets the station's usual value of that calendar month plus
    the departure of the stations around from theirs, nearer ones weighing
    more; it stays NULL without either. Each day's missing and reported values
    meet in one task, which adds up the departures there: the pairs of near
    stations, whose number grows with the square of how densely stations
    stand, are neither shuffled nor stored.
    """
    values = days.where(F.col(measure).isNotNull()).select("station", "date", F.month("date").alias("month"), F.col(measure).alias("value"))
    values = stored(values, "values")
    usual = values.groupBy("station", "month").agg(F.avg("value").alias("usual"))
    span = values.groupBy("station").agg(F.min("date").alias("a"), F.max("date").alias("b"))
    every = span.select("station", F.explode(F.sequence("a", "b")).alias("date"))
    missing = every.join(values, ["station", "date"], "left_anti")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]
    points = _usable(places).select("station", *axes)
    departures = (
        values.join(usual, ["station", "month"])
        .join(points, "station")
        .select(F.col("date").alias("date"), *[F.col(a).alias(a) for a in "xyz"], (F.col("value") - F.col("usual")).alias("departure"))
    )
    around = (
        missing.join(points, "station", "left")
        .groupBy("date")
        .cogroup(departures.groupBy("date"))
        .applyInArrow(_departures_around(km), "station string, date date, departure double")
    )
    estimated = (
        around.withColumn("month", F.month("date"))
        .join(usual, ["station", "month"], "left")
        .select("station", "date", F.lit(False).alias("measured"), (F.col("usual") + F.col("departure")).alias(measure))
    )
    return values.select("station", "date", F.lit(True).alias("measured"), F.col("value").alias(measure)).unionByName(estimated)


def linked_events(days: DataFrame, places: DataFrame, measure: str, least: float, km: float = 300.0) -> DataFrame:
    """Days with ``measure`` of at least ``least``, joined to events where they are close in space and time.

    Two such days are linked if they are at most one day apart and belong to
    one station or to stations nearer than ``km``. ``first_day, first_station,
    last_day, stations, station_days, peak`` of every event.
    """
    heavy = days.where(F.col(measure) >= least).select("station", "date", F.col(measure).alias("value"))
    heavy = stored(heavy.withColumn("day_id", F.monotonically_increasing_id()), "heavy-days")
    near = near_stations(places, km).select("station", "other")
    near = near.unionByName(heavy.select("station", F.col("station").alias("other")).distinct())
    others = heavy.select(F.col("station").alias("other"), F.col("date").alias("near_date"), F.col("day_id").alias("near_id"))
    # The reverse pair of stations finds the day before.
    links = (
        heavy.join(near, "station")
        .select("day_id", "other", F.explode(F.array("date", F.date_add("date", 1))).alias("near_date"))
        .join(others, ["other", "near_date"])
    )
    groups = connected_components(links, "day_id", "near_id").select(F.col("node").alias("day_id"), "component")
    first = F.min(F.struct("date", "station"))
    return (
        heavy.join(groups, "day_id", "left")
        .groupBy(F.coalesce("component", "day_id").alias("event"))
        .agg(
            first["date"].alias("first_day"),
            first["station"].alias("first_station"),
            F.max("date").alias("last_day"),
            F.count_distinct("station").alias("stations"),
            F.count(F.lit(1)).alias("station_days"),
            F.max("value").alias("peak"),
        )
        .drop("event")
    )
