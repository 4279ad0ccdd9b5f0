"""Merging deliveries, corrections and the quarantine, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from obsframe.functions.parse import MEASURES, READING_COLUMNS, observation_date
from obsframe.operators import quality as q

BASE = {c: None for c in READING_COLUMNS}


def reading(station, day, loaded, **values):
    r = dict(BASE, station=station, obs_date=day, loaded_at=loaded, src_file=f"1930/{station}.csv")
    r.update(values)
    return tuple(r[c] for c in READING_COLUMNS)


SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in READING_COLUMNS)
T1, T2, T3 = dt.datetime(1930, 1, 2), dt.datetime(1930, 1, 5), dt.datetime(1930, 3, 1)

ROWS = [
    reading("A", "1930-01-01", T1, temp=" 10.0"),
    reading("A", "1930-01-01", T1, temp=" 10.0"),
    reading("A", "1930-01-01", T2, temp=" 11.0"),
    reading("A", "1930-01-01", T2, temp=" 11.5"),
    reading("B", "1930-01-01", T1, temp=" 12.0", dewp="1.0"),
    reading("B", "1930-01-01", T3, temp=" 12.0", dewp=None),
    reading("99999999999", "1930-01-01", T1, temp=" 5.0"),
    reading("99999999999", "1930-01-01", T1, temp=" 5.0"),
    reading("99999999999", "1930-01-01", T2, temp=" 6.0"),
    reading("A", "31/01/1930", T1, temp="NaN"),
    reading("A", None, T1, temp=" 7.0"),
]


def merged(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("date", observation_date())
    return q.latest_per_station_day(df)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, str(v)) for v in row))


def test_merge_keeps_latest_and_unmerged(spark):
    out = merged(spark, ROWS).collect()
    a = sorted(r["temp"] for r in out if r["station"] == "A" and r["obs_date"] == "1930-01-01")
    assert a == [" 11.0", " 11.5"]
    assert [r["loaded_at"] for r in out if r["station"] == "B"] == [T3]
    assert sorted(r["temp"] for r in out if r["station"] == "99999999999") == [" 5.0", " 6.0"]
    assert sum(1 for r in out if r["date"] is None) == 2


def test_merge_ignores_arrival_order_and_is_idempotent(spark):
    expected = as_set(merged(spark, ROWS))
    for perm in itertools.islice(itertools.permutations(ROWS), 0, 720, 240):
        assert as_set(merged(spark, list(perm))) == expected
    once = merged(spark, ROWS).drop("date")
    twice = q.latest_per_station_day(once.withColumn("date", observation_date()))
    assert as_set(twice) == expected


def test_merge_exchanges_only_station_days_with_several_rows(spark, monkeypatch):
    """Two rows stay out: C's, and that of the unknown station with a loading time of its own; A's undated rows share theirs."""
    df = spark.createDataFrame([*ROWS, reading("C", "1930-01-01", T1)], SCHEMA).withColumn("date", observation_date())
    expected = as_set(q.latest_per_station_day(df))
    compared, whole = [], q.latest_per_station_day
    monkeypatch.setattr(q, "latest_per_station_day", lambda rows, date_col: compared.append(rows.count()) or whole(rows, date_col))
    assert as_set(q.merge_station_days(df)) == expected
    monkeypatch.setattr(q, "MOST_SENT", 0)
    assert as_set(q.merge_station_days(df)) == expected
    assert compared == [10, 12]


def test_correction_log(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("date", observation_date())
    log = {(r["station"], r["date"]): r for r in q.correction_log(df).collect()}
    assert set(log) == {("A", dt.date(1930, 1, 1)), ("B", dt.date(1930, 1, 1))}
    a = log[("A", dt.date(1930, 1, 1))]
    assert (a["versions"], a["first_loaded_at"], a["last_loaded_at"], a["changed_columns"]) == (3, T1, T2, "temp")
    assert log[("B", dt.date(1930, 1, 1))]["changed_columns"] == "dewp"


def test_classify_and_split(spark):
    rows = ROWS + [reading("C", "1930-02-02", T1, temp="12..3", prcp="7,5", sndp="")]
    classified = q.classify_readings(spark.createDataFrame(rows, SCHEMA))
    bad = {(r["station"], r["obs_date"]): (r["reason"], r["bad_columns"]) for r in q.quarantined(classified).collect()}
    assert bad[("A", "31/01/1930")] == ("bad_date", "temp")
    assert bad[("A", None)] == ("bad_date", "")
    assert bad[("C", "1930-02-02")] == ("bad_number", "temp,prcp")
    assert q.clean(classified).count() + q.quarantined(classified).count() == len(rows)


def test_classification_is_small_enough_to_be_compiled(spark, capsys):
    """The JVM runs methods of more than 8000 bytes uncompiled, several times slower."""
    rows = spark.createDataFrame(ROWS, SCHEMA)
    q.classify_readings(rows).withColumn("status", F.col("reason").isNull()).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_missing_profile_classes_add_up(spark):
    codes = spark.createDataFrame([(m, "9999.9", "u", "m") for m in MEASURES], "measure string, missing_code string, unit string, meaning string")
    rows = ROWS + [reading("C", "1930-02-02", T1, temp="9999.90", dewp="  ")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("year", F.year(observation_date()))
    prof = q.missing_profile(df, codes, ["year"])
    for r in prof.collect():
        assert r["nulls"] + r["empties"] + r["codes"] + r["numbers"] + r["junks"] == r["rows"]
    temp1930 = prof.where("measure = 'temp' AND year = 1930").collect()[0]
    assert (temp1930["codes"], temp1930["junks"]) == (1, 0)


def test_only_rows_with_a_repeat_are_exchanged_whole(spark, capsys, monkeypatch):
    """Four texts and NULLs, one row three times; with one digest for all rows the result is the same."""
    rows = [("a", None), (None, "a"), ("a", "b"), ("a", "b"), ("a", "b"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    found = q.dedup_exact(df)
    assert len(found.collect()) == 4 and set(map(tuple, found.collect())) == set(rows)
    found.explain()
    assert "LeftAnti" in capsys.readouterr().out
    monkeypatch.setattr(q.F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    assert sorted(map(str, q.dedup_exact(df).collect())) == sorted(map(str, found.collect()))
    monkeypatch.setattr(q, "MOST_SENT", 0)
    assert sorted(map(str, q.dedup_exact(df).collect())) == sorted(map(str, found.collect()))
