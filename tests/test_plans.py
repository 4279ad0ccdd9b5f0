"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import os

import pytest

from obsframe.plans import orders, quality, readings


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(orders.shipdate_describe_by_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(l_shipdate), GreaterThanOrEqual(l_shipdate" in plan
    assert "ReadSchema: struct<l_extendedprice:double,l_shipdate:timestamp_ntz>" in plan


def test_single_measure_reads_two_columns(spark, sf001):
    plan = plan_of(readings.describe_by_year(spark, sf001))
    assert "ReadSchema: struct<obs_date:string,dewp:string>" in plan


def test_no_python_evaluation_in_analyses(spark, sf001):
    jobs = [
        readings.describe_all_measures_by_year,
        readings.histogram_by_year,
        readings.quantile_pairs_by_year,
        readings.ols_fit_all_pairs,
        readings.scatter_grid_clean,
        quality.correction_log,
        quality.missing_value_profile,
    ]
    for job in jobs:
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_jobs_take_the_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert readings.describe_by_year(spark, odd).count() > 0


def test_sorted_measure_is_ascending_with_nulls_first(spark, sf001):
    values = [r["value"] for r in readings.sorted_measure(spark, sf001).collect()]
    nulls = sum(1 for v in values if v is None)
    assert all(v is None for v in values[:nulls])
    rest = values[nulls:]
    assert rest == sorted(rest)
    raw = spark.read.parquet(os.path.join(sf001, "daily_readings.parquet"))
    assert len(values) == raw.count()
