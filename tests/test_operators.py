"""Operators on small tables built by the tests, with edge cases.

The weather rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from obsframe.functions.codes import without_code
from obsframe.functions.parse import measure_value, observation_date, unreadable_text
from obsframe.operators import distribution as dist
from obsframe.operators import regression as reg
from obsframe.operators import summary
from obsframe.operators.selection import Selection, filter_days, parse_dmy_interval, parse_interval
from obsframe.sources.listing import listing_manifest

WEATHER = [
    ("A", "1929-01-01", "  -9.0", " -12.0"),
    ("A", "1929-01-31", "  -1.0", "  -4.0"),
    ("A", "1929-12-31", "   5.0", "   1.0"),
    ("B", "1930-01-01", "  10.0", "   6.0"),
    ("B", "1930-03-03", "  40.0", None),
    ("B", "1930-03-04", None, "  30.0"),
    ("A", "1931-07-15", "  75.0", "  60.0"),
]


@pytest.fixture(scope="module")
def weather(spark):
    df = spark.createDataFrame(WEATHER, "STATION string, DATE string, TEMP string, DEWP string")
    return df.select(
        "STATION",
        observation_date("DATE").alias("d"),
        measure_value("TEMP").alias("t"),
        measure_value("DEWP").alias("w"),
    )


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-6)


def test_describe_all_and_by_year(weather):
    row = summary.describe(weather, "t").collect()[0]
    assert row["count"] == 6
    assert row["mean"] == approx(20.0)
    assert (row["min"], row["max"]) == (-9.0, 75.0)
    assert row["skewness"] == approx(0.935664)
    assert row["kurtosis"] == approx(-0.565735)
    assert row["stddev"] == approx(31.723808)
    years = summary.describe(weather, "t", "d", "year").collect()
    assert [r["year"] for r in years] == [1929, 1930, 1931]
    y1929, y1930, y1931 = years
    assert y1929["skewness"] == approx(-0.172801) and y1929["kurtosis"] == approx(-1.5)
    assert y1930["skewness"] == approx(0.0) and y1930["kurtosis"] == approx(-2.0)
    assert y1931["count"] == 1 and y1931["skewness"] is None and y1931["stddev"] is None


def test_describe_counts_add_up(weather):
    total = summary.describe(weather, "t").collect()[0]["count"]
    by_year = sum(r["count"] for r in summary.describe(weather, "t", "d", "year").collect())
    by_month = sum(r["count"] for r in summary.describe(weather, "t", "d", "year_month").collect())
    assert total == by_year == by_month


def test_year_month_and_seasonal_means(weather):
    ym = summary.describe(weather, "t", "d", "year_month").collect()
    assert len(ym) == 5
    assert [(r["year"], r["month"]) for r in ym] == sorted((r["year"], r["month"]) for r in ym)
    jan = {(r["year"], r["month"]): r["mean"] for r in ym}
    assert jan[(1929, 1)] == approx(-5.0) and jan[(1930, 1)] == approx(10.0)
    season = {r["month"]: r["mean"] for r in summary.mean_series(weather, "t", "d", "month_of_year").collect()}
    assert season == {1: approx(0.0), 3: approx(40.0), 7: approx(75.0), 12: approx(5.0)}


def test_unknown_grain_is_an_error(weather):
    with pytest.raises(ValueError):
        summary.describe(weather, "t", "d", "week")


def test_null_date_forms_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), ("1930-01-01", 2.0), ("bad", 3.0)], "s string, v double")
    rows = summary.describe(df.select(observation_date("s").alias("d"), "v"), "v", "d", "year").collect()
    assert rows[0]["year"] is None and rows[0]["count"] == 2
    assert rows[1]["year"] == 1930


def test_intervals(weather):
    sel = Selection(weather, "d")
    assert sel.frame().count() == 7
    assert sel.narrow("1929-12-31", "1930-01-01").frame().count() == 2
    assert sel.set_interval("1929-1930").frame().count() == 6
    assert sel.set_interval("01/01/1929-03/03/1930").frame().count() == 5
    assert sel.set_interval("1/1/1929-3/3/1930").frame().count() == 5
    assert sel.set_interval("1930-1929").frame().count() == 0
    replaced = sel.set_interval("1931-1931").set_interval("1929-1929")
    assert replaced.frame().count() == 3
    assert sel.set_interval("1929-1930").reset().frame().count() == 7


@pytest.mark.parametrize("text", ["31/02/1930-03/03/1930", "01/01/1929-1930", "1929", "", "1929-1930-1931"])
def test_bad_interval_text(text):
    with pytest.raises(ValueError):
        parse_interval(text)


def test_dmy_parsing():
    iv = parse_dmy_interval("15/06/1933-14/09/1933")
    assert (iv.begin, iv.end) == (dt.date(1933, 6, 15), dt.date(1933, 9, 14))


def test_timestamp_interval_includes_whole_last_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 10, 23, 59, 59),), (dt.datetime(2024, 1, 11, 0, 0),), (dt.datetime(2024, 1, 5),)],
        "ts timestamp_ntz",
    )
    assert filter_days(df, "ts", "2024-01-05", "2024-01-10").count() == 2


def test_measure_text_parsing(spark):
    texts = ["  -9.0", "", "NaN", "12..3", "7,5", "--", None, "1e5", "12\n", " 0012.50 ", "-", "9999.9"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(measure_value("s")).collect()]
    assert got == [-9.0, None, None, None, None, None, None, None, None, 12.5, None, 9999.9]
    bad = [r[0] for r in df.select(unreadable_text("s")).collect()]
    assert bad == [False, False, True, True, True, True, False, True, True, False, True, False]


def test_code_removed_numerically(spark):
    df = spark.createDataFrame([("9999.90",), ("9999.9",), ("12.0",), (None,)], "s string")
    got = [r[0] for r in df.select(without_code(measure_value("s"), 9999.9)).collect()]
    assert got == [None, None, 12.0, None]


def test_dates(spark):
    texts = ["1931-02-30", "1932-02-29", " 1931-02-03 ", "31/01/1931", "1931-2-3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(observation_date("s")).collect()]
    assert got == [None, dt.date(1932, 2, 29), dt.date(1931, 2, 3), None, None, None, None]


def test_histogram_edges_and_counts(weather):
    rows = dist.histogram(weather, "t", 4).collect()
    assert [r["lower"] for r in rows] == approx([-9.0, 12.0, 33.0, 54.0])
    assert rows[-1]["upper"] == approx(75.0)
    assert [r["count"] for r in rows] == [4, 0, 1, 1]


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(7.0,), (7.0,), (None,)], "v double")
    rows = dist.histogram(const, "v", 50).collect()
    assert len(rows) == 50 and rows[0]["lower"] == approx(6.5) and rows[-1]["upper"] == approx(7.5)
    assert sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert dist.histogram(empty, "v", 50).count() == 0


def test_histogram_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(0, 1, 3000), 2).tolist() + [0.1 * k for k in range(0, 50)]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    counts = [r["count"] for r in dist.histogram(df, "v", 50).collect()]
    expected, _ = np.histogram(np.array(values), bins=50)
    assert counts == expected.tolist()


def test_grouped_histogram_bounds_per_group(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 10.0), (2, 5.0), (2, 5.0), (3, None)], "g int, v double")
    rows = dist.histogram_by(df, ["g"], "v", 10).orderBy("g", "bin").collect()
    by = {}
    for r in rows:
        by.setdefault(r["g"], []).append(r)
    assert set(by) == {1, 2}
    assert by[1][0]["lower"] == approx(0.0) and sum(r["count"] for r in by[1]) == 2
    assert min(r["lower"] for r in by[2]) == approx(4.5) and sum(r["count"] for r in by[2]) == 2


def test_scatter_grid_and_quantile_pairs_differ(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "x double, y double")
    cells = sorted((r["x_bin"], r["y_bin"]) for r in dist.scatter_grid(df, "x", "y", 50).collect())
    assert cells == [(0, 49), (25, 25), (49, 0)]
    curve = dist.quantile_pairs_by(df, [], "x", "y", 2).orderBy("p").collect()
    assert [(r["x"], r["y"]) for r in curve] == [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]


def test_quantile_pairs_fixture(weather):
    curve = {r["p"]: (r["x"], r["y"]) for r in dist.quantile_pairs_by(weather, [], "t", "w", 2).collect()}
    assert curve[0.0] == (-9.0, -12.0)
    assert curve[0.5] == (approx(7.5), approx(3.5))
    assert curve[1.0] == (75.0, 60.0)


def test_exact_quantiles_match_numpy(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        vals = np.round(rng.normal(g, 1, 200 + 37 * g), 1).tolist() + [5.0] * (20 * g)
        rows += [(g, float(v)) for v in vals]
    rows += [(0, None), (3, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r["g"], r["i"]): r["q"] for r in dist.exact_quantiles(df, ["g"], "v", 100).collect()}
    for g in range(3):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        expected = np.quantile(vals, [i / 100 for i in range(101)])
        assert [got[(g, i)] for i in range(101)] == approx(expected.tolist(), rel=1e-12)
    assert not any(k[0] == 3 for k in got)


def test_ols_cases(spark):
    cases = [
        ([(1, 3), (2, 5), (3, 7), (4, 9), (5, None), (None, 100)], 4, 1.0, 2.0),
        ([(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)], 5, 2.2, 0.6),
        ([(1, 2), (3, 2)], 2, 2.0, 0.0),
        ([(1, 1), (1, 2)], 2, None, None),
        ([(1, 2)], 1, None, None),
    ]
    for rows, n, a, b in cases:
        typed = [tuple(None if v is None else float(v) for v in r) for r in rows]
        df = spark.createDataFrame(typed, "x double, y double")
        r = reg.ols_fit(df, "y", "x").collect()[0]
        assert r["n"] == n
        assert (r["intercept"], r["slope"]) == ((None, None) if a is None else (approx(a), approx(b)))


def test_ols_fixture_predictions(weather):
    fit = reg.ols_fit(weather, "w", "t").collect()[0]
    assert fit["n"] == 5 and fit["intercept"] == approx(-3.371178) and fit["slope"] == approx(0.848199)
    assert reg.ols_predict(weather, "w", "t", 50).collect()[0]["predicted"] == approx(39.038752)
    line = reg.ols_line(weather, "w", "t").collect()[0]
    assert (line["x_min"], line["x_max"]) == (-9.0, 75.0)
    assert line["y_at_min"] == approx(-11.004965) and line["y_at_max"] == approx(60.243717)


def test_ols_ignores_partitioning(spark):
    rows = [(float(i), 3.0 * i + (i % 7) * 0.1) for i in range(500)]
    df = spark.createDataFrame(rows, "x double, y double")
    a = reg.ols_fit(df.repartition(1), "y", "x").collect()[0]
    b = reg.ols_fit(df.repartition(13), "y", "x").collect()[0]
    assert a["slope"] == approx(b["slope"], rel=1e-12) and a["intercept"] == approx(b["intercept"], rel=1e-9)


def test_moments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (10.0,)], "v double")
    r = summary.describe(df, "v").collect()[0]
    assert r["stddev"] == approx(3.535534) and r["skewness"] == approx(1.138420) and r["kurtosis"] == approx(-0.212, rel=1e-3)
    flat = summary.describe(spark.createDataFrame([(2.0,)] * 4, "v double"), "v").collect()[0]
    assert flat["stddev"] == 0.0 and flat["skewness"] is None and flat["kurtosis"] is None
    none = summary.describe(spark.createDataFrame([(None,)], "v double"), "v").collect()[0]
    assert none["count"] == 0 and none["mean"] is None and none["stddev"] is None


LISTING = """<table>
<tr><th><a href="?C=N">Name</a></th></tr>
<tr><th><hr></th></tr>
<tr><td><a href="../">Parent</a></td></tr>
<tr><td><a href="x">A.csv</a></td><td><a href="y">other</a></td></tr>
<TR class="r">
  <td><a href="B.csv?download=1"><b>B</b>.csv</a></td></TR>
<tr><td>no link here</td></tr>
<tr><td><a href="c">C&amp;D.csv </a></td></tr>
<tr><th><hr></th></tr>
</table>"""


def test_listing_manifest(spark):
    pages = spark.createDataFrame([(1, "http://h/1930/", LISTING)], "page_id long, url string, html string")
    rows = listing_manifest(pages).orderBy("pos").collect()
    assert [(r["pos"], r["file_name"]) for r in rows] == [(3, "A.csv"), (4, "B.csv"), (6, "C&D.csv")]
    assert rows[0]["file_url"] == "http://h/1930/A.csv"


def test_approximate_quantile_pairs_close_to_exact(spark):
    rows = [(float(i % 97), float((i * 7) % 101)) for i in range(2000)]
    df = spark.createDataFrame(rows, "x double, y double")
    exact = {r["p"]: (r["x"], r["y"]) for r in dist.quantile_pairs_by(df, [], "x", "y", 10).collect()}
    approx_curve = {r["p"]: (r["x"], r["y"]) for r in dist.quantile_pairs_by(df, [], "x", "y", 10, approximate=True).collect()}
    assert set(exact) == set(approx_curve)
    for p, (x, y) in exact.items():
        assert abs(approx_curve[p][0] - x) <= 1.0 and abs(approx_curve[p][1] - y) <= 1.0
