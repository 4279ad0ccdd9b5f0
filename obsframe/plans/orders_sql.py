"""DuckDB SQL stating what the order-line, event and page jobs of :mod:`obsframe.plans.orders` return."""

from __future__ import annotations

from obsframe.plans.archive_sql import manifest
from obsframe.plans.sql_parts import describe, histogram, ols

SHIPDATE_DESCRIBE_BY_YEAR_SQL = describe(
    "SELECT year(l_shipdate)::INTEGER AS year, l_extendedprice AS v FROM lineitem "
    "WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1999-01-01'",
    ("year",),
)

EVENTS_DATE_RANGE_SQL = "SELECT * FROM events WHERE ts >= TIMESTAMP '2024-01-05' AND ts < TIMESTAMP '2024-01-11'"

LINEITEM_DISCOUNT_HISTOGRAM_SQL = histogram("SELECT l_discount AS v FROM lineitem")

LINEITEM_MONTH_OF_YEAR_MEAN_SQL = (
    "SELECT month(l_shipdate)::INTEGER AS month, avg(l_quantity) AS mean FROM lineitem "
    "WHERE l_shipdate IS NOT NULL GROUP BY 1"
)

LINEITEM_PRICE_FIT_SQL = f"""
WITH f AS (SELECT {ols('l_extendedprice * (1 - l_discount)', 'l_extendedprice')} FROM lineitem)
SELECT n, intercept, slope, intercept + slope * 50000 AS predicted_50000 FROM f
"""

LINEITEM_CSV_ROUND_TRIP_SQL = "SELECT l_shipdate, l_quantity, l_extendedprice, l_discount, l_tax FROM lineitem"

PAGES_LISTING_MANIFEST_SQL = manifest("pages", "li", 3)
