"""Column expressions shared by all jobs."""

from obsframe.functions.parse import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    MEASURES,
    READING_COLUMNS,
    UNKNOWN_STATION,
    is_decimal_text,
    measure_value,
    observation_date,
    unreadable_text,
)
from obsframe.functions.stats import STAT_NAMES, describe_aggs, ols_aggs

__all__ = [
    "DATE_PATTERN",
    "DECIMAL_PATTERN",
    "MEASURES",
    "READING_COLUMNS",
    "STAT_NAMES",
    "UNKNOWN_STATION",
    "describe_aggs",
    "is_decimal_text",
    "measure_value",
    "observation_date",
    "ols_aggs",
    "unreadable_text",
]
