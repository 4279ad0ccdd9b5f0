"""Least-squares fits of one measure on another, and predictions from them.

``y = intercept + slope * x`` is fitted over complete pairs (both values
non-NULL in the same row) with Spark's mergeable ``regr_*`` aggregates, so a
fit is one partial aggregate whatever the partitioning or row order. The
coefficients are NULL when fewer than two pairs exist or ``x`` is constant,
and so is every prediction from them.

Where predictions need the fit, it is a scalar subquery: Spark computes the
one-row fit first and hands it to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.stats import ols_aggs
from obsframe.operators.selection import Interval, filter_days


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ols_fit(df: DataFrame, y: str | Column, x: str | Column) -> DataFrame:
    """One row: ``n, intercept, slope``."""
    return df.agg(*ols_aggs(_col(y), _col(x)))


def ols_fit_by(df: DataFrame, keys: Sequence[str], y: str | Column, x: str | Column) -> DataFrame:
    """One fit per group: ``*keys, n, intercept, slope``."""
    return df.groupBy(*keys).agg(*ols_aggs(_col(y), _col(x)))


def fit_scalar(df: DataFrame, y: str | Column, x: str | Column) -> Column:
    """The fit as a scalar struct ``(n, intercept, slope)``, usable in any expression."""
    return df.agg(F.struct(*ols_aggs(_col(y), _col(x)))).scalar()


def predict(fit: Column, x: Column) -> Column:
    """``intercept + slope * x`` from a fit struct."""
    return fit.getField("intercept") + fit.getField("slope") * x


def ols_line(df: DataFrame, y: str | Column, x: str | Column) -> DataFrame:
    """The fitted line at the predictor's smallest and largest value.

    ``x_min``/``x_max`` are taken over all non-NULL x, not only complete
    pairs. One aggregate computes both the extremes and the fit.
    """
    xc = _col(x)
    f = df.agg(F.min(xc).alias("x_min"), F.max(xc).alias("x_max"), *ols_aggs(_col(y), xc))
    return f.select(
        "x_min",
        (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
        "x_max",
        (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"),
    )


def ols_predict(df: DataFrame, y: str | Column, x: str | Column, value: float) -> DataFrame:
    """One row: the predicted ``y`` at ``x = value``; extrapolation is allowed."""
    f = df.agg(*ols_aggs(_col(y), _col(x)))
    v = F.lit(float(value))
    return f.select(v.alias("x"), (F.col("intercept") + F.col("slope") * v).alias("predicted"))


def prediction_report(df: DataFrame, y: str | Column, x: str | Column, value: float) -> DataFrame:
    """Fit, line ends and predicted point in one row, from one aggregate."""
    xc = _col(x)
    f = df.agg(*ols_aggs(_col(y), xc), F.min(xc).alias("x_min"), F.max(xc).alias("x_max"))
    v = F.lit(float(value))

    def line(c: Column) -> Column:
        return F.col("intercept") + F.col("slope") * c

    return f.select(
        "n",
        "intercept",
        "slope",
        "x_min",
        line(F.col("x_min")).alias("y_at_min"),
        "x_max",
        line(F.col("x_max")).alias("y_at_max"),
        v.alias("x"),
        line(v).alias("predicted"),
    )


def predict_values(df: DataFrame, y: str | Column, x: str | Column) -> DataFrame:
    """One fit over ``df``, then a prediction for every distinct non-NULL x present: ``x, predicted``."""
    fit = fit_scalar(df, y, x)
    xs = df.select(_col(x).alias("x")).where(F.col("x").isNotNull()).distinct()
    return xs.select("x", predict(fit, F.col("x")).alias("predicted"))


def ols_fit_pairs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """A fit for every ordered pair of measures (a measure with itself included).

    Both directions of a pair are fitted over the same complete rows, so the
    job aggregates each unordered pair once: every row emits one
    ``(pair, a, b)`` tuple per unordered pair where both values are present,
    and one grouped aggregate keeps count, means, variances and covariance
    per pair (the same mergeable buffers ``regr_slope`` uses). The partial
    aggregate holds one buffer set per pair and task, so only those buffers
    are shuffled. ``slope(y on x) = cov / var(x)``, NULL when ``var(x)`` is 0.
    """
    measures = list(measures)
    pairs = [(i, j) for i in range(len(measures)) for j in range(i, len(measures))]
    tuples = [
        F.when(
            F.col(measures[i]).isNotNull() & F.col(measures[j]).isNotNull(),
            F.struct(F.lit(k).alias("pair"), F.col(measures[i]).alias("a"), F.col(measures[j]).alias("b")),
        )
        for k, (i, j) in enumerate(pairs)
    ]
    present = df.select(F.explode(F.filter(F.array(*tuples), lambda t: t.isNotNull())).alias("t")).select("t.*")
    moments = present.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
        F.var_pop("a").alias("var_a"),
        F.var_pop("b").alias("var_b"),
        F.covar_pop("a", "b").alias("cov"),
    )
    names = df.sparkSession.createDataFrame(
        [(k, measures[i], measures[j]) for k, (i, j) in enumerate(pairs)], "pair int, a_name string, b_name string"
    )
    joined = names.join(F.broadcast(moments), "pair", "left")

    def direction(y: str, x: str) -> DataFrame:
        slope = F.when(F.col(f"var_{x}") > 0, F.col("cov") / F.col(f"var_{x}"))
        return joined.select(
            F.col(f"{y}_name").alias("y_measure"),
            F.col(f"{x}_name").alias("x_measure"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            (F.col(f"mean_{y}") - slope * F.col(f"mean_{x}")).alias("intercept"),
            slope.alias("slope"),
        )

    both = direction("b", "a").unionByName(direction("a", "b").where(F.col("y_measure") != F.col("x_measure")))
    return both


def impute_by_fit(df: DataFrame, target: str, predictor: str, keep: Sequence[str]) -> DataFrame:
    """Fill a missing ``target`` from ``predictor`` with a line fitted on complete rows.

    One row per row of ``df`` whose target is NULL and predictor present:
    ``*keep, predictor, <target>_filled``.
    """
    fit = fit_scalar(df, target, predictor)
    return df.where(F.col(target).isNull() & F.col(predictor).isNotNull()).select(
        *keep, predictor, predict(fit, F.col(predictor)).alias(f"{target}_filled")
    )


def holdout_error(
    df: DataFrame,
    y: str,
    x: str,
    time: str,
    train: Interval,
    test: Interval,
) -> DataFrame:
    """Fit on the training days, then RMSE and MAE of the residuals on the test days.

    One row: ``n_train, n_test, intercept, slope, rmse, mae``; the errors are
    NULL without test pairs.
    """
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = fit_scalar(filter_days(complete, time, train.begin, train.end), y, x)
    test_rows = filter_days(complete, time, test.begin, test.end)
    resid = F.col(y) - predict(fit, F.col(x))
    return test_rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        F.avg(F.abs(resid)).alias("mae"),
    ).select(
        fit.getField("n").alias("n_train"),
        "n_test",
        fit.getField("intercept").alias("intercept"),
        fit.getField("slope").alias("slope"),
        "rmse",
        "mae",
    )


def trend_fit(yearly: DataFrame, keys: Sequence[str], mean: str = "mean", year: str = "year") -> DataFrame:
    """Least-squares trend of a yearly series per group, each year weighing the same.

    ``yearly`` holds one row per (group, year); years with a NULL mean are
    left out, and a group without any still gets a row with ``years = 0``.
    Returns ``*keys, years, intercept, slope``.
    """
    return yearly.groupBy(*keys).agg(
        F.count(F.col(mean)).alias("years"),
        F.regr_intercept(F.col(mean), F.col(year).cast("double")).alias("intercept"),
        F.regr_slope(F.col(mean), F.col(year).cast("double")).alias("slope"),
    )
