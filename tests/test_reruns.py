"""Jobs that store tables return exactly the current input's result, whatever ran before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsframe.functions.parse import READING_COLUMNS
from obsframe.operators.distribution import exact_quantiles
from obsframe.plans import quality, readings
from obsframe.plans.archive import load_observations, write_by_year_job


def _archive(spark, source, target, part):
    """A copy of the reading tables under ``target`` with the rows for which ``part`` holds."""
    for table in ("daily_readings", "measure_codes"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        (df.where(part) if table == "daily_readings" else df).write.parquet(f"{target}/{table}.parquet")
    return str(target)


@pytest.mark.parametrize(
    "job", [write_by_year_job, quality.upsert_station_days, quality.quarantine_bad_readings, quality.clean_observations_by_year]
)
def test_smaller_and_empty_input_leave_no_old_rows(spark, sf0001, tmp_path, job):
    whole = job(spark, sf0001).count()
    early = _archive(spark, sf0001, tmp_path / "early", "obs_date < '1931'")
    first = job(spark, early).count()
    assert first < whole and job(spark, early).count() == first
    assert job(spark, _archive(spark, sf0001, tmp_path / "none", "false")).count() == 0


def test_loading_reads_only_the_files_of_the_table(spark, sf0001, tmp_path):
    load_observations(spark, sf0001)
    files = spark.read.parquet(f"{sf0001}/csv_files.parquet")
    one = files.agg(F.min("path")).first()[0]
    files.where(F.col("path") == one).write.parquet(f"{tmp_path}/one/csv_files.parquet")
    files.limit(0).write.parquet(f"{tmp_path}/none/csv_files.parquet")
    assert [r.path for r in load_observations(spark, f"{tmp_path}/one").select("path").distinct().collect()] == [one]
    assert load_observations(spark, f"{tmp_path}/none").count() == 0


def test_quantiles_do_not_depend_on_a_reused_exchange(spark):
    df = spark.range(400_000).select(F.lit(1).alias("g"), ((F.col("id") * 7919) % 400_000).cast("double").alias("v"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = exact_quantiles(df, ["g"], "v").orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    value = next(c for c in rows[0].asDict() if c not in ("g", "i"))
    assert [r[value] for r in rows] == pytest.approx([i / 100 * 399_999 for i in range(101)])


def test_jobs_inside_an_interval(spark, tmp_path):
    days = [("1928-12-31", "50.0", "1.0"), (" 1929-01-01", " 10.0", "1.0"), ("1930-03-03 ", "20.0", "3.0"),
            ("1930-01-05", "9999.9", "5.0"), ("1930-03-04", "70.0", "2.0"), (None, "80.0", "2.0")]
    rows = [{c: None for c in READING_COLUMNS} | {"station": "1", "obs_date": d, "temp": t, "visib": v} for d, t, v in days]
    stored = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in READING_COLUMNS))
    stored.write.parquet(f"{tmp_path}/daily_readings.parquet")
    codes = [("temp", "9999.9"), ("visib", "999.9")]
    spark.createDataFrame(codes, "measure string, missing_code string").write.parquet(f"{tmp_path}/measure_codes.parquet")
    root = str(tmp_path)
    series = {(r.grain, r.period): r["mean"] for r in readings.interval_mean_series(spark, root).collect()}
    assert series == {("year", 1929): 10.0, ("year", 1930): 20.0, ("month", 1): 10.0, ("month", 3): 20.0}
    bins = readings.interval_histogram(spark, root).collect()
    assert len(bins) == 50 and [r["count"] for r in bins if r["count"]] == [1, 1] and bins[0]["lower"] == 10.0
    report = readings.interval_prediction_report(spark, root).first()
    assert (report["n"], report["slope"], report["intercept"], report["predicted"]) == pytest.approx((2, 5.0, 5.0, 15.0))
    assert (report["x_min"], report["x_max"]) == (1.0, 5.0)
    plan = readings.filter_date_range(spark, root)._jdf.queryExecution().toString()
    assert "obs_date" in plan.split("PushedFilters: ")[-1].split("]")[0]


def test_every_listed_measure_has_a_row_without_readings(spark, sf0001, tmp_path):
    root = _archive(spark, sf0001, tmp_path / "none", "false")
    assert {r["values"] for r in readings.column_range_all_measures(spark, root).collect()} == {0}
    assert len(readings.yearly_trend_fit(spark, root).collect()) == 12
