"""The same analyses over order lines, events and generic web pages.

These bind the operators to tables with real date and timestamp columns
(``lineitem.l_shipdate``, ``events.ts``), where interval filters reach the
Parquet scan as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.operators import distribution as dist
from obsframe.operators import regression as reg
from obsframe.operators import summary
from obsframe.operators.selection import Selection, filter_days
from obsframe.plans.common import output_folder
from obsframe.sources.layout import read_padded_csv_by_year, write_padded_csv_by_year
from obsframe.sources.listing import listing_manifest
from obsframe.sources.tables import read_table

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def shipdate_describe_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of line prices per ship year over the interval 1996-1998."""
    sel = Selection(read_table(spark, root, "lineitem"), "l_shipdate").set_interval("1996-1998")
    return summary.describe(sel.frame(), "l_extendedprice", "l_shipdate", "year")


def events_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Events from 5 to 10 January 2024, all of the last day included."""
    return filter_days(read_table(spark, root, "events"), "ts", "2024-01-05", "2024-01-10")


def lineitem_discount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """50 equal-width bins of line discount."""
    return dist.histogram(read_table(spark, root, "lineitem"), "l_discount", 50)


def lineitem_month_of_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantity per month of ship date, years pooled; lines without a ship date have no month."""
    li = read_table(spark, root, "lineitem").where(F.col("l_shipdate").isNotNull())
    return summary.mean_series(li, "l_quantity", "l_shipdate", "month_of_year")


def lineitem_price_fit(spark: SparkSession, root: str) -> DataFrame:
    """Discounted price fitted on list price, with the prediction at 50,000."""
    li = read_table(spark, root, "lineitem")
    y = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    fit = reg.ols_fit(li, y, "l_extendedprice")
    return fit.select("n", "intercept", "slope", (F.col("intercept") + F.col("slope") * 50000.0).alias("predicted_50000"))


def lineitem_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Store order lines as padded text CSV by ship year, read the folders back by header and type them."""
    out = output_folder(spark, "lineitem_csv_round_trip")
    li = read_table(spark, root, "lineitem")
    write_padded_csv_by_year(li, "l_shipdate", LINE_MEASURES, out)
    return read_padded_csv_by_year(spark, out, "l_shipdate", LINE_MEASURES)


def pages_listing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """File manifest of generic web pages whose links sit in list items, first three items skipped."""
    return listing_manifest(read_table(spark, root, "pages", spread_small=True), row_tag="li", skip=3)
