"""Sources: CSV file checks and loading, landing files, year-partitioned storage.

File contents below are made up for the tests.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from obsframe.functions.parse import READING_COLUMNS
from obsframe.plans.common import shared_folder
from obsframe.sources import csv_files as csv
from obsframe.sources import layout, settings
from obsframe.sources.layout import (
    read_by_year,
    read_padded_csv_by_year,
    with_year_field,
    write_by_year,
    write_padded_csv_by_year,
    write_partitioned,
)

HEADER = csv.STANDARD_HEADER


def line(station: str, day: str, temp: str = "  10.0") -> str:
    fields = [station, day, "1.0", "2.0", "3.0", "NAME, X", temp] + [" 1"] * 21
    return ",".join(f'"{f}"' for f in fields)


def files_frame(spark, bodies):
    rows = [(i, f"1930/{i}.csv", 1930, f"{i}.csv", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, path string, year int, file_name string, body string")


def fresh(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_validation_rules(spark):
    swapped = HEADER.replace('"TEMP"', '"X"').replace('"DEWP"', '"TEMP"').replace('"X"', '"DEWP"')
    bodies = [
        "﻿" + HEADER + "\r\n" + line("A", "1930-01-01") + "\r\n\r\n" + line("A", "1930-01-02") + "\r\n",
        HEADER + "\n" + line("A", "1930-01-01") + "\n" + line("A", "1930-01-02")[:40],
        swapped + "\n" + line("A", "1930-01-01") + "\n",
        "",
        HEADER + "\n" + line("A", "1930-01-01").replace('"NAME, X"', '"NAME "X"') + "\n\n\n",
    ]
    got = {r["file_id"]: r for r in csv.validate_files(files_frame(spark, bodies)).collect()}
    assert (got[0]["header_ok"], got[0]["data_lines"], got[0]["bad_lines"]) == (True, 2, 0)
    assert (got[1]["header_ok"], got[1]["data_lines"], got[1]["bad_lines"]) == (True, 2, 1)
    assert (got[2]["header_ok"], got[2]["data_lines"], got[2]["bad_lines"]) == (False, 1, 0)
    assert (got[3]["header_ok"], got[3]["data_lines"], got[3]["bad_lines"]) == (False, 0, 0)
    assert (got[4]["header_ok"], got[4]["data_lines"], got[4]["bad_lines"]) == (True, 1, 1)


def test_loading_by_header_and_quarantine(spark):
    swapped = HEADER.replace('"TEMP"', '"X"').replace('"DEWP"', '"TEMP"').replace('"X"', '"DEWP"')
    bodies = [
        HEADER + "\n" + line("A", "1930-01-01", " -9.0") + "\n" + line("A", "1930-01-01", " -9.0") + "\n",
        swapped + "\n" + line("B", "1930-01-01") + "\n",
        HEADER + "\n" + line("C", "1930-01-01") + "\n" + "cut off",
    ]
    lines = csv.split_lines(files_frame(spark, bodies).select("path", "body"))
    loaded = csv.loaded_rows(lines)
    rejected = csv.rejected_lines(lines)
    assert loaded.columns[:2] == ["station", "obs_date"] and loaded.columns[-1] == "path"
    rows = loaded.collect()
    assert sorted(r["station"] for r in rows) == ["A", "A", "C"]
    assert {r["temp"] for r in rows if r["station"] == "A"} == {" -9.0"}
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_header", "bad_line"]
    total = sum(r["data_lines"] for r in csv.validate_files(files_frame(spark, bodies)).collect())
    assert loaded.count() + rejected.count() == total


def test_land_files_byte_for_byte_and_rerun(spark):
    root = fresh(spark, "landed")
    body = "﻿" + HEADER + "\r\n" + line("A", "1930-01-01") + "\r\n" + "cut"
    rows = [
        (1, "1930/A.csv", 1930, "A.csv", "old copy", "2020-01-01 00:00:00"),
        (2, "1930/A.csv", 1930, "A.csv", body, "2021-01-01 00:00:00"),
        (3, "1931/B.csv", 1931, "B.csv", "é\n", "2021-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file_id long, path string, year int, file_name string, body string, t string")
    df = df.withColumn("fetched_at", F.to_timestamp_ntz("t")).drop("t")
    first = {r["path"]: r for r in csv.land_files(df, root).collect()}
    assert first["1930/A.csv"]["file_id"] == 2 and first["1931/B.csv"]["bytes"] == 3
    local = root[len("file:"):] if root.startswith("file:") else root
    with open(os.path.join(local, "1930", "A.csv"), "rb") as f:
        assert f.read() == body.encode("utf-8")
    again = {r["path"]: r for r in csv.land_files(df, root).collect()}
    assert again == first
    assert sorted(os.listdir(os.path.join(local, "1930"))) == ["A.csv"]
    back = {r["path"]: r["body"] for r in csv.read_landed(csv.land_files(df, root), root).collect()}
    assert back == {"1930/A.csv": body, "1931/B.csv": "é\n"}


def test_write_by_year_round_trip_and_pruning(spark, sf0001):
    root = fresh(spark, "by-year")
    readings = spark.read.parquet(os.path.join(sf0001, "daily_readings.parquet")).select(*READING_COLUMNS)
    from obsframe.functions.parse import observation_date

    write_by_year(readings, root, observation_date())
    write_by_year(readings, root, observation_date())
    back = read_by_year(spark, root, with_year_field(readings.schema))
    assert back.count() == readings.count()
    assert back.drop("year").exceptAll(readings).count() == 0
    assert readings.exceptAll(back.drop("year")).count() == 0
    one_year = back.where(F.col("year") == 1931)
    one_year.write.format("noop").mode("overwrite").save()
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 1931)]" in plan
    assert one_year.count() == readings.where(F.year(observation_date()) == 1931).count()


def test_padded_csv_round_trip_and_header_check(spark, sf0001):
    root = fresh(spark, "padded")
    li = spark.read.parquet(os.path.join(sf0001, "lineitem.parquet"))
    measures = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    write_padded_csv_by_year(li, "l_shipdate", measures, root)
    raw = spark.read.text(root, recursiveFileLookup=True)
    assert raw.where(F.col("value").startswith("l_shipdate")).count() >= 1
    assert raw.where(F.col("value").contains(",    ")).count() > 0
    back = read_padded_csv_by_year(spark, root, "l_shipdate", measures)
    expected = li.select("l_shipdate", *measures)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        read_padded_csv_by_year(spark, root, "l_shipdate", ("l_tax", "l_quantity", "l_extendedprice", "l_discount")).collect()


def test_files_load_under_their_own_path_whatever_their_names(spark, tmp_path):
    from obsframe.plans import archive

    names = ["A.csv", "_hidden.csv", ".dot.csv", "y.CSV", "a b.csv", "é%20+.csv", "plain", "-.csv"]
    good, bad = HEADER + "\n" + line("A", "1930-01-01") + "\n", HEADER.replace("TEMP", "X")
    bodies = [good] * len(names) + [bad, bad + "\n" + line("B", "1930-01-01"), "", HEADER]
    rows = [(i, f"1930/{n}", 1930, n, b) for i, (n, b) in enumerate(zip([*names, "no lines.csv", "line.csv", "empty.csv", "header.csv"], bodies))]
    files = spark.createDataFrame(rows, "file_id long, path string, year int, file_name string, body string")
    files.withColumn("fetched_at", F.lit("2021-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/csv_files.parquet")
    assert sorted(r["path"] for r in archive.load_observations(spark, str(tmp_path)).collect()) == sorted(f"1930/{n}" for n in names)
    rejected = {r["path"]: (r["line_no"], r["reason"]) for r in archive.rejected_observation_lines(spark, str(tmp_path)).collect()}
    assert rejected == {
        "1930/no lines.csv": (None, "bad_header"), "1930/line.csv": (1, "bad_header"), "1930/empty.csv": (None, "bad_header")
    }


def test_files_per_year_follow_the_data_size(spark):
    root = fresh(spark, "few-files")
    rows = spark.range(20_000, numPartitions=12).select("id", (1930 + F.col("id") % 5).cast("int").alias("year"))
    write_partitioned(rows, root)
    files = [r["f"] for r in spark.read.parquet(root).select(F.input_file_name().alias("f")).distinct().collect()]
    assert len(files) == 5 and spark.read.parquet(root).count() == 20_000


def test_load_job_stores_loaded_and_rejected_lines(spark, sf001):
    from obsframe.plans import archive

    loaded = archive.load_observations(spark, sf001)
    rejected = archive.rejected_observation_lines(spark, sf001)
    files = spark.read.parquet(os.path.join(sf001, "csv_files.parquet"))
    latest = csv.latest_copies(files)
    total = sum(r["data_lines"] for r in csv.validate_files(latest).collect())
    assert loaded.count() + rejected.count() == total
    assert set(r["reason"] for r in rejected.collect()) <= {"bad_header", "bad_line"}


def test_file_texts_reach_the_writer_a_few_at_a_time(spark, tmp_path, monkeypatch):
    """A hundred made-up files in one task; the setting for it is gone afterwards."""
    def writer(root):
        return lambda batches: (pdf.assign(bytes=len(pdf))[["path", "file_id", "bytes"]] for pdf in batches)

    monkeypatch.setattr(csv, "_write_files", writer)
    files = spark.range(100).selectExpr("id file_id", "1930 year", "id || '.csv' file_name", "'1930/' || id path", "'x' body", "now() fetched_at")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    landed = csv.land_files(files.coalesce(1), str(tmp_path / "files"))
    stored = csv.store_manifest(landed.coalesce(1), str(tmp_path / "manifest")).collect()
    assert len(stored) == 100 and max(r.bytes for r in stored) <= csv.WRITTEN_AT_ONCE
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_rows_are_stored_by_status_without_being_sorted(spark, tmp_path, monkeypatch):
    """Spark sorts rows before a write by folder unless it may keep several files open."""
    name, held = "spark.sql.maxConcurrentOutputFileWriters", []

    @contextmanager
    def noted(*setting):
        with settings.session_setting(*setting):
            held.append(int(spark.conf.get(name)))
            yield

    monkeypatch.setattr(layout, "session_setting", noted)
    df = spark.range(10).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') status").coalesce(1)
    layout.write_partitioned(df, str(tmp_path / "out"), "status", gather=False)
    assert held == [layout.OPEN_FILES] and int(spark.conf.get(name)) == 0
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == sorted(map(tuple, df.collect()))
