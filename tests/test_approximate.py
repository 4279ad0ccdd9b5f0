"""The approximate jobs against brute-force answers from DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from obsframe.plans import readings
from obsframe.plans.readings_sql import APPROX_DISTINCT_STATIONS_EXACT_SQL
from obsframe.plans.sql_parts import clean_value, obs_date
from tests.compare import duckdb_result

FOLDERS = ["sf0.01", "odd"]


def folder_of(data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        pytest.skip(f"no {name} tables")
    return root


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_stations_within_five_percent(spark, data_dir, name):
    root = folder_of(data_dir, name)
    exact = {r.year: r.stations for r in duckdb_result(APPROX_DISTINCT_STATIONS_EXACT_SQL, root).itertuples()}
    got = {r["year"]: r["stations"] for r in readings.approx_distinct_stations_by_year(spark, root).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert got[year] >= 1 and abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


@pytest.mark.parametrize("name", FOLDERS)
def test_quartiles_within_rank_bound(spark, data_dir, name):
    root = folder_of(data_dir, name)
    d = obs_date()
    sql = f"""
        SELECT year({d})::INTEGER AS year, month({d})::INTEGER AS month, {clean_value('temp')} AS v
        FROM daily_readings WHERE {d} IS NOT NULL AND {clean_value('temp')} IS NOT NULL"""
    groups = defaultdict(list)
    for r in duckdb_result(sql, root).itertuples():
        groups[(r.year, r.month)].append(r.v)
    got = {(r["year"], r["month"]): r for r in readings.approx_quartiles_by_year_month(spark, root).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["values"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            target = p * (n - 1)
            slack = max(0.01 * n, 1)
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (key, p, q)
            assert min(abs(i - target) for i in ranks) <= slack, (key, p, q, target)
