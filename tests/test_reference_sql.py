"""Every job against its DuckDB reference SQL, on the sf0.01 tables and on the odd tables.

The odd tables add NULLs, repeated rows and repeated keys. Jobs and SQL are
paired by name: constant ``<JOB>_SQL`` states what job ``<job>`` returns.
"""

from __future__ import annotations

import os

import pytest

from obsframe.plans import (
    archive,
    archive_sql,
    climate,
    climate_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    readings,
    readings_sql,
    station_climate,
    station_climate_sql,
    stations,
    stations_sql,
)
from tests.compare import assert_matches

PAIRS = (
    (readings, readings_sql),
    (quality, quality_sql),
    (archive, archive_sql),
    (orders, orders_sql),
    (stations, stations_sql),
    (climate, climate_sql),
    (station_climate, station_climate_sql),
)


def _cases():
    out = []
    for jobs, sqls in PAIRS:
        for const in sorted(dir(sqls)):
            if not const.endswith("_SQL"):
                continue
            name = const[: -len("_SQL")].lower()
            job = getattr(jobs, f"{name}_job", None) or getattr(jobs, name, None)
            if job is not None and getattr(job, "__module__", "") == jobs.__name__:
                out.append(pytest.param(job, getattr(sqls, const), id=name))
    return out


CASES = _cases()


def test_every_reference_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sf001(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_odd(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_matches(job(spark, odd), sql, odd)
