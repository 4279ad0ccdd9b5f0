"""Property tests: interval text and histogram binning against independent computations."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsframe.operators import distribution as dist
from obsframe.operators.selection import parse_dmy_interval, parse_interval

np = pytest.importorskip("numpy")

days = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))


@given(days, days, st.booleans())
@settings(max_examples=200, deadline=None)
def test_day_first_text_round_trips(a, b, pad):
    fmt = (lambda d: f"{d.day:02d}/{d.month:02d}/{d.year}") if pad else (lambda d: f"{d.day}/{d.month}/{d.year}")
    iv = parse_dmy_interval(f"{fmt(a)}-{fmt(b)}")
    assert (iv.begin, iv.end) == (a, b)


@given(st.integers(1000, 9999), st.integers(1000, 9999))
@settings(max_examples=100, deadline=None)
def test_year_text(first, last):
    iv = parse_interval(f"{first}-{last}")
    assert (iv.begin, iv.end) == (dt.date(first, 1, 1), dt.date(last, 12, 31))


values = st.lists(
    st.one_of(
        st.integers(-500, 500).map(lambda k: k / 10),
        st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=60,
)


@given(values, st.integers(1, 50))
@settings(max_examples=15, deadline=None)
def test_histogram_counts_match_numpy(spark, vals, bins):
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r["count"] for r in dist.histogram(df, "v", bins).collect()]
    lo, hi = min(vals), max(vals)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    expected, _ = np.histogram(np.array(vals, dtype=float), bins=bins, range=rng)
    assert sum(got) == len(vals)
    assert got == expected.tolist()
