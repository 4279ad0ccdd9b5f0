"""Aggregate expressions: descriptive statistics and least-squares fits.

All are Spark built-ins with mergeable buffers, so a grouped aggregation runs
a partial aggregate before the shuffle and moves one buffer per group and
partition, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the descriptive statistics, in output order.
STAT_NAMES = ("count", "mean", "min", "max", "skewness", "kurtosis", "stddev")


def describe_aggs(v: str | Column, prefix: str = "") -> list[Column]:
    """Descriptive statistics of the non-NULL values of ``v``.

    ``count`` counts values, not rows. ``skewness`` is the population
    ``m3 / m2^1.5`` and ``kurtosis`` the population excess ``m4 / m2^2 - 3``;
    both are NULL when ``m2`` is 0. ``stddev`` is the sample deviation
    (divisor ``n - 1``), NULL below two values. Everything but ``count`` is
    NULL without values.
    """
    c = F.col(v) if isinstance(v, str) else v
    return [
        F.count(c).alias(prefix + "count"),
        F.avg(c).alias(prefix + "mean"),
        F.min(c).alias(prefix + "min"),
        F.max(c).alias(prefix + "max"),
        F.skewness(c).alias(prefix + "skewness"),
        F.kurtosis(c).alias(prefix + "kurtosis"),
        F.stddev_samp(c).alias(prefix + "stddev"),
    ]


def ols_aggs(y: str | Column, x: str | Column, prefix: str = "") -> list[Column]:
    """Least-squares line ``y = intercept + slope * x`` over complete pairs.

    ``n`` is the number of rows where both values are non-NULL. The slope is
    ``cov(x, y) / var(x)`` and the intercept ``mean(y) - slope * mean(x)``;
    both are NULL when fewer than two pairs exist or ``x`` is constant. Note
    that Spark's ``regr_*`` functions take the dependent variable first.
    """
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    return [
        F.regr_count(yc, xc).alias(prefix + "n"),
        F.regr_intercept(yc, xc).alias(prefix + "intercept"),
        F.regr_slope(yc, xc).alias(prefix + "slope"),
    ]
