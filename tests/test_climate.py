"""Climate jobs on small tables with answers worked out by hand; all readings are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsframe.operators import climate
from obsframe.sources.csv_files import HEADER_NAMES, rows_by_header

FIRST, LATER = datetime(1990, 1, 1), datetime(1991, 1, 1)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "station string, obs_date string, loaded_at timestamp_ntz, temp double")


def test_a_day_counts_by_its_latest_rows(spark):
    rows = [("a", " 1930-01-01", FIRST, 9.0), ("a", "1930-01-01", LATER, 1.0), ("a", "1930-01-01 ", LATER, 2.0),
            ("a", "1930-02-30", LATER, 5.0), ("99999999999", "1930-01-01", LATER, 5.0), ("b", "1930-01-01", LATER, None)]
    days = climate.daily_values(climate.known_days(_readings(spark, rows)), {"temp": F.col("temp")})
    assert {tuple(r) for r in days.collect()} == {("a", date(1930, 1, 1), 2.0), ("b", date(1930, 1, 1), None)}


def test_gaps_and_records(spark):
    rows = [("a", d, FIRST, t) for d, t in (("1930-01-01", 0.0), ("1930-01-01", 0.0), ("1930-01-02", 3.0), ("1930-01-05", 3.0))]
    dated = climate.known_days(_readings(spark, [*rows, ("b", "1930-01-01", FIRST, None)]))
    assert [tuple(r) for r in climate.reporting_gaps(dated).collect()] == [("a", date(1930, 1, 3), date(1930, 1, 4), 2)]
    found = climate.station_records(dated, {"heat": F.col("temp")}, {"cold": F.col("temp")}).collect()
    assert {tuple(r) for r in found} == {("a", "heat", 3.0, date(1930, 1, 2)), ("a", "cold", 0.0, date(1930, 1, 1))}


def test_snow_seasons_run_from_july_to_june(spark):
    days = [("a", date(1930, 6, 30), 1.0), ("a", date(1930, 7, 1), 0.0), ("a", date(1931, 1, 5), 2.0), ("a", date(1931, 2, 5), None)]
    found = climate.snow_seasons(spark.createDataFrame(days, "station string, date date, sndp double")).collect()
    assert {tuple(r) for r in found} == {
        ("a", 1929, date(1930, 6, 30), date(1930, 6, 30), 1), ("a", 1930, date(1931, 1, 5), date(1931, 1, 5), 1)
    }


@pytest.mark.parametrize("constant_wind", [False, True])
def test_forecast_equals_a_least_squares_solver(spark, constant_wind):
    rng = np.random.default_rng(1)
    x = rng.normal(50, 10, (60, 3))
    if constant_wind:
        x[:, 2] = 4.0
    first = date(1930, 1, 1).toordinal()
    days = [("a", date.fromordinal(first + i + (i >= 50)), *map(float, row)) for i, row in enumerate(x)]
    df = spark.createDataFrame(days, "station string, date date, temp double, dewp double, wdsp double")
    got = climate.next_day_forecast(df, date.fromordinal(first + 40)).collect()[0]
    pairs = [i for i in range(59) if i != 49]
    train, test = [i for i in pairs if i < 40], [i for i in pairs if i >= 40]
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert got.no_change_rmse == pytest.approx(np.sqrt(np.mean([(x[i + 1, 0] - x[i, 0]) ** 2 for i in test])))
    if constant_wind:
        assert got.intercept is None and got.wdsp_coef is None and got.rmse is None
        return
    a = np.column_stack([np.ones(59), x[:-1]])
    b = np.linalg.lstsq(a[train], x[1:, 0][train], rcond=None)[0]
    assert [got.intercept, got.temp_coef, got.dewp_coef, got.wdsp_coef] == pytest.approx(b.tolist())
    assert got.rmse == pytest.approx(np.sqrt(np.mean((x[1:, 0][test] - a[test] @ b) ** 2)))


def test_forecast_of_an_empty_table_is_one_row(spark):
    none = spark.createDataFrame([], "station string, date date, temp double, dewp double, wdsp double")
    assert [tuple(r) for r in climate.next_day_forecast(none, date(1930, 1, 1)).collect()] == [(0, 0, *[None] * 6)]


def test_values_follow_the_header_of_their_own_file(spark):
    body = '\ufeff"DATE","STATION","NAME"\r\n"1930-01-01","7","A, B"\r\n\n"1930-01-02","'
    row = rows_by_header(spark.createDataFrame([(body,)], "body string")).collect()
    assert [(r.STATION, r.DATE, r.NAME, r.TEMP) for r in row] == [("7", "1930-01-01", "A, B", None), ("", "1930-01-02", None, None)]
    assert list(row[0].asDict()) == list(HEADER_NAMES)
