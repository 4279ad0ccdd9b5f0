"""Long-term station jobs on small tables with answers worked out by hand; all values are made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta
from math import log, sqrt

import pytest

from obsframe.operators import nearby, station_climate

DAYS = "station string, date date, x double"


def _monthly(values):
    """A day per month from January 1930 on, with the given values."""
    return [("a", date(1930 + i // 12, i % 12 + 1, 15), float(v)) for i, v in enumerate(values)]


def test_return_levels(spark):
    """Maxima 1 to 5 differ by 2 on average; half of that is the second L-moment."""
    days = [("a", date(1930 + i, 7, d), float(i + 1) if d == 1 else None if d == 2 else 0.0) for i in range(5) for d in (1, 2, 3)]
    days += [("b", date(1930 + i, 7, 1), 1.0) for i in range(4)]
    (row,) = station_climate.return_levels(spark.createDataFrame(days, DAYS), ["x"], [10]).collect()
    scale = 1 / log(2)
    location = 3 - 0.5772156649 * scale
    assert tuple(row)[:3] == ("a", "x", 5) and tuple(row)[3:] == pytest.approx((location, scale, location - scale * log(-log(0.9))))


def test_trend_of_a_steady_rise(spark):
    """Three years, a degree a year: 3 pairs of years for each of 12 months, all rising; one wild value moves no median."""
    values = [i // 12 for i in range(36)]
    (row,) = station_climate.robust_trends(spark.createDataFrame(_monthly(values), DAYS), "x").collect()
    assert tuple(row) == pytest.approx(("a", 36, 1.0, 35 / sqrt(12 * 3 * 2 * 11 / 18)))
    values[30] = 1000
    assert station_climate.robust_trends(spark.createDataFrame(_monthly(values), DAYS), "x").first().slope == 1.0


def test_break_between_two_years(spark):
    """Anomalies of -5 in the first year and 5 in the second; their variance is 25 * 24 / 23."""
    (row,) = station_climate.break_points(spark.createDataFrame(_monthly([0] * 12 + [10] * 12), DAYS), "x").collect()
    assert (row.station, row.months, row.break_month, row.shift) == ("a", 24, date(1931, 1, 1), 10.0)
    assert row.statistic == pytest.approx(12 * 12 * 100 / (24 * 25 * 24 / 23))
    level = spark.createDataFrame(_monthly([7] * 24), DAYS)
    assert station_climate.break_points(level, "x").count() == 0


def test_heat_wave_over_the_leap_day(spark):
    """Warm days from 27 February to 1 March 1932, a leap year; in other years each day is as warm as all others."""
    days = [("a", date(1930, 1, 1) + timedelta(n), 50.0) for n in range(5 * 365)]
    warm = {date(1932, 2, 27), date(1932, 2, 28), date(1932, 2, 29), date(1932, 3, 1)}
    days = [(s, d, 60.0 + d.day % 2 if d in warm else x) for s, d, x in days]
    (row,) = station_climate.heat_waves(spark.createDataFrame(days, DAYS), "x").collect()
    assert tuple(row) == ("a", date(1932, 2, 27), date(1932, 3, 1), 4, 61.0)


PLACES = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("north", 89.9, 0.0), ("pole", 89.9, 180.0), ("far", 45.0, 10.0), ("bad", 95.0, 0.0), ("none", None, None)]


def test_near_stations_across_the_date_line_and_the_pole(spark):
    places = spark.createDataFrame(PLACES, "station string, latitude double, longitude double")
    found = {(r.station, r.other): r.km for r in nearby.near_stations(places, 300).collect()}
    across = 6371 * 0.2 * 3.14159265 / 180
    assert found == {pair: pytest.approx(across) for pair in (("a", "b"), ("b", "a"), ("north", "pole"), ("pole", "north"))}


def test_gaps_are_filled_from_near_stations(spark):
    """Both stations average 10 and 20 in January; on the missing day the neighbour is 3 warmer than usual."""
    places = spark.createDataFrame(PLACES, "station string, latitude double, longitude double")
    days = [("a", date(1930, 1, 1), 8.0), ("a", date(1930, 1, 2), None), ("a", date(1930, 1, 4), 12.0)]
    days += [("b", date(1930, 1, 1), 17.0), ("b", date(1930, 1, 2), 23.0), ("far", date(1930, 1, 3), 99.0)]
    found = nearby.gapless_series(spark.createDataFrame(days, DAYS), places, "x").where("station = 'a'").orderBy("date").collect()
    assert [(r.date.day, r.measured, r.x) for r in found] == [(1, True, 8.0), (2, False, pytest.approx(13.0)), (3, False, None), (4, True, 12.0)]


def test_gaps_among_many_near_stations_make_no_rows_of_pairs(spark, monkeypatch):
    """Sixty crowded stations miss a day each; the estimates equal those of a plain loop over all pairs."""
    pairs = {(r.station, r.other): r.km for r in nearby.near_stations(_crowd(spark), 1200).collect()}
    monkeypatch.setattr(nearby, "near_stations", None)
    monkeypatch.setattr(nearby, "PAIRS_AT_ONCE", 7)
    value = {(i, d): float(i * d % 11) for i in range(60) for d in range(1, 6) if d != 2 + i % 3}
    days = [(f"s{i}", date(1930, 1, d), x) for (i, d), x in value.items()]
    usual = {i: sum(value.get((i, d), 0.0) for d in range(1, 6)) / 4 for i in range(60)}
    found = nearby.gapless_series(spark.createDataFrame(days, DAYS), _crowd(spark), "x").where("not measured").collect()
    assert len(found) == 60
    for row in found:
        i, d = int(row.station[1:]), row.date.day
        near = [(1 - pairs[row.station, f"s{j}"] / 1200, value[j, d] - usual[j]) for j in range(60) if (j, d) in value and (row.station, f"s{j}") in pairs]
        wanted = usual[i] + sum(w * x for w, x in near) / sum(w for w, _ in near)
        assert row.x == pytest.approx(wanted, rel=1e-9)


def _crowd(spark):
    places = [(f"s{i}", 60.0 + i * 7 % 20, (175.0 + i * 3 % 17 + 180) % 360 - 180) for i in range(60)]
    return spark.createDataFrame(places, "station string, latitude double, longitude double")


def test_rain_events_link_over_days_and_stations(spark):
    """a and b are near, so their days form one event; two days later a new one begins, and far is on its own."""
    places = spark.createDataFrame(PLACES, "station string, latitude double, longitude double")
    days = [("a", 1, 1.0), ("b", 2, 2.0), ("a", 3, 1.5), ("a", 5, 1.0), ("far", 2, 4.0), ("b", 4, 0.9), ("none", 1, 1.0), ("none", 2, 1.0)]
    df = spark.createDataFrame([(s, date(1930, 1, d), x) for s, d, x in days], DAYS)
    found = {tuple(r) for r in nearby.linked_events(df, places, "x", 1.0).collect()}
    jan = [date(1930, 1, d) for d in range(1, 7)]
    assert found == {
        (jan[0], "a", jan[2], 2, 3, 2.0), (jan[4], "a", jan[4], 1, 1, 1.0), (jan[1], "far", jan[1], 1, 1, 4.0), (jan[0], "none", jan[1], 1, 2, 1.0)
    }
    assert nearby.linked_events(df.limit(0), places, "x", 1.0).collect() == []
