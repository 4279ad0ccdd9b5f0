"""Jobs on a few readings and downloads whose results were worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsframe.functions.parse import READING_COLUMNS
from obsframe.operators import fetch
from obsframe.operators import regression as reg
from obsframe.operators.selection import parse_interval
from obsframe.plans import quality, readings

#: Day, temperature, dew point, visibility, arrival. With codes removed the dew point is half the temperature plus 1.
ROWS = [
    ("1929-01-01", " 10.0", "6.0", "1.0", dt.datetime(1929, 1, 2)),
    ("1929-07-01", " 50.0", "26.0", "2.0", dt.datetime(1929, 7, 11)),
    ("1930-01-01", " 20.0", "11.0", "3.0", dt.datetime(1930, 1, 4)),
    ("1930-07-01", " 70.0", "36.0", "5.0", dt.datetime(1930, 7, 1, 12)),
    ("1930-07-02", "9999.9", "5.0", "999.9", dt.datetime(1930, 7, 6)),
    (None, "30.0", None, "4.0", dt.datetime(1930, 7, 6)),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    rows = [
        {c: None for c in READING_COLUMNS} | {"station": "1", "obs_date": d, "temp": t, "dewp": w, "visib": v, "loaded_at": a}
        for d, t, w, v, a in ROWS
    ]
    names = [c for c in READING_COLUMNS if c != "loaded_at"]
    schema = ", ".join([*(f"{c} string" for c in names), "loaded_at timestamp_ntz"])
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/daily_readings.parquet")
    codes = [("temp", "9999.9"), ("dewp", "9999.9"), ("visib", "999.9")]
    spark.createDataFrame(codes, "measure string, missing_code string").write.parquet(f"{folder}/measure_codes.parquet")
    return folder


def near(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_ranges_and_typed_measures(spark, root):
    raw = readings.column_range(spark, root).first()
    assert (raw["min"], raw["max"]) == (10.0, 9999.9)
    real = {r["measure"]: (r["values"], r["min"], r["max"]) for r in readings.column_range_all_measures(spark, root).collect()}
    assert real == {"temp": (5, 10.0, 70.0), "dewp": (5, 5.0, 36.0), "visib": (5, 1.0, 5.0)}
    assert readings.numeric_measures_job(spark, root).where("temp = 9999.9").count() == 1
    assert readings.numeric_measures_with_codes(spark, root).where("temp IS NULL AND dewp = 5").count() == 1


def test_means_by_year_and_month(spark, root):
    yearly = {(r["measure"], r["year"]): r["mean"] for r in readings.mean_by_year_all_measures(spark, root).collect() if r["mean"]}
    assert yearly == near({
        ("temp", 1929): 30, ("temp", 1930): 45, ("dewp", 1929): 16, ("dewp", 1930): 52 / 3, ("visib", 1929): 1.5, ("visib", 1930): 4,
    })
    season = {(r["measure"], r["month"]): r["mean"] for r in readings.mean_by_month_of_year_all_measures(spark, root).collect() if r["mean"]}
    assert season == near({
        ("temp", 1): 15, ("temp", 7): 60, ("dewp", 1): 8.5, ("dewp", 7): 67 / 3, ("visib", 1): 2, ("visib", 7): 3.5,
    })
    report = {(r["grain"], r["period"]): r["mean"] for r in readings.mean_series_report(spark, root).collect()}
    assert report == near({
        ("year", 1929): 30, ("year", 1930): 3363.3, ("year", None): 30, ("month", 1): 15, ("month", 7): 3373.3, ("month", None): 30,
    })


def test_anomalies_and_trend(spark, root):
    anomalies = {(r["year"], r["month"]): (r["mean"], r["month_mean"], r["anomaly"]) for r in readings.monthly_anomaly(spark, root).collect()}
    assert anomalies == {(1929, 1): (10, 15, -5), (1930, 1): (20, 15, 5), (1929, 7): (50, 60, -10), (1930, 7): (70, 60, 10)}
    trend = {r["measure"]: r for r in readings.yearly_trend_fit(spark, root).collect()}["temp"]
    assert (trend["years"], trend["slope"], trend["intercept"]) == near((2, 15, 30 - 15 * 1929))


def test_fits(spark, root):
    by_year = {r["year"]: (r["n"], r["intercept"], r["slope"]) for r in readings.ols_fit_by_year(spark, root).collect()}
    assert by_year[1929] == near((2, 1, 0.5)) and by_year[1930] == near((2, 1, 0.5))
    pairs = {(r["y_measure"], r["x_measure"]): (r["n"], r["intercept"], r["slope"]) for r in readings.ols_fit_all_pairs(spark, root).collect()}
    assert len(pairs) == 9
    assert pairs["dewp", "temp"] == near((4, 1, 0.5)) and pairs["temp", "dewp"] == near((4, -2, 2))
    assert pairs["temp", "temp"] == near((5, 0, 1)) and pairs["temp", "visib"] == near((5, 6, 10))
    table = {r["x"]: r["predicted"] for r in readings.ols_predict_table(spark, root).toDF("x", "predicted").collect()}
    assert table == near({1.0: 16, 2.0: 26, 3.0: 36, 4.0: 46, 5.0: 56})
    assert [r["dewp_filled"] for r in readings.impute_missing_by_ols(spark, root).collect()] == near([16])


def test_errors_on_later_years(spark, root):
    """The line through 1929 is 40 x - 30; it misses the two readings of 1930 by 70 and 100."""
    typed = readings.numeric_measures_with_codes(spark, root)
    row = reg.holdout_error(typed, "temp", "visib", "date", parse_interval("1929-1929"), parse_interval("1930-1930")).first()
    got = [row[c] for c in ("n_train", "n_test", "slope", "intercept", "rmse", "mae")]
    assert got == near([2, 2, 40, -30, 7450**0.5, 85])


def test_late_arrivals(spark, root):
    """Exactly three days after its day is not late."""
    rows = {r["year"]: (r["rows"], r["late_rows"], r["max_delay_days"]) for r in quality.late_arrival_profile(spark, root).collect()}
    assert rows == {1929: (2, 1, 10.0), 1930: (3, 1, 4.0)}


def test_download_bookkeeping(spark):
    base = "https://archive.invalid/daily-summary"
    a, b, c, d = f"{base}/1929/s1/a.csv", f"{base}/1929/s1/b.csv", f"{base}/1930/s1/c.csv", f"{base}/1930/s1/d.csv"
    tries = [(a, 1929, 500, None), (a, 1929, 200, 100), (b, 1929, None, None), (b, 1929, 404, None), (c, 1930, 404, None), (c, 1930, 503, None)]
    log = spark.createDataFrame(
        [(i, *t, dt.datetime(2020, 1, 1, i)) for i, t in enumerate(tries)],
        "fetch_id long, file_url string, year int, status int, bytes long, started_at timestamp_ntz",
    )
    names = ["files", "done", "failed", "interrupted_attempts", "attempts", "bytes"]
    years = {r["year"]: [r[n] for n in names] for r in fetch.status_by_year(log).collect()}
    assert years == {1929: [2, 1, 0, 1, 4, 100], 1930: [1, 0, 1, 0, 2, 0]}
    assert {tuple(r) for r in fetch.retry_profile(log).collect()} == {(2, True, 1), (2, False, 2)}
    manifest = spark.createDataFrame([(u, u.rsplit("/", 1)[1]) for u in (a, b, c, d)], "file_url string, file_name string")
    assert {tuple(r) for r in fetch.resume_plan(manifest, log).collect()} == {(b, 2, 404), (c, 2, 503), (d, 0, None)}
    files = spark.createDataFrame([(1929, "a.csv"), (1929, "a.csv"), (1930, "z.csv")], "year int, file_name string")
    found = fetch.manifest_vs_landed(manifest.where(F.col("file_name") < "c"), files).collect()
    assert {tuple(r) for r in found} == {(1929, "a.csv", True, 2), (1929, "b.csv", True, 0), (1930, "z.csv", False, 1)}
