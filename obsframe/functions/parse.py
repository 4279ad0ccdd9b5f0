"""Reading the archive's text columns as typed values.

Readings arrive as text: numbers are space-padded (``"  -9.0"``), and a
missing reading may be empty text, NULL, ``NaN``, junk such as ``12..3``, or a
numeric "no reading" code such as ``9999.9``. Dates are normally
``YYYY-MM-DD`` but may be blank, day-first or impossible.

All helpers return Spark ``Column`` expressions so that parsing happens inside
whole-stage code generation, next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve measures of a daily summary, in table order.
MEASURES = (
    "temp", "dewp", "slp", "stp", "visib", "wdsp",
    "mxspd", "gust", "max_temp", "min_temp", "prcp", "sndp",
)

# Columns of a loaded daily reading, in table order.
READING_COLUMNS = (
    "station", "obs_date", "latitude", "longitude", "elevation", "name",
    "temp", "temp_attributes", "dewp", "dewp_attributes",
    "slp", "slp_attributes", "stp", "stp_attributes",
    "visib", "visib_attributes", "wdsp", "wdsp_attributes",
    "mxspd", "gust", "max_temp", "max_attributes", "min_temp", "min_attributes",
    "prcp", "prcp_attributes", "sndp", "frshtt", "src_file", "loaded_at",
)

# Station id that marks reports whose station is unknown.
UNKNOWN_STATION = "99999999999"

# A plain decimal: optional minus, digits, optional point followed by digits.
# ``\z`` (not ``$``) so that a trailing line break is not accepted.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A missing reading (nothing but spaces) or a padded decimal. Possessive, so that long padding is read once.
MISSING_OR_DECIMAL_PATTERN = r"^ *+(-?[0-9]+(\.[0-9]+)?)? *+\z"

# An ISO day, checked for existence separately.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: str | Column) -> Column:
    """True when the space-trimmed text is a plain decimal number.

    NULL input gives NULL, which filters and ``when`` treat as false.
    """
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def measure_value(text: str | Column) -> Column:
    """The padded text of a measure as a double, or NULL when it is not a number.

    The text is trimmed of spaces and must be a plain decimal; empty text,
    ``NaN``, junk and NULL all give NULL. The decimal is read exactly and
    rounded to the nearest double. Numeric no-reading codes are kept; see
    :func:`obsframe.functions.codes.without_code` to drop them.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def unreadable_text(text: str | Column) -> Column:
    """True when a measure's text is present but not a number.

    NULL and text that is empty after trimming count as missing, not
    unreadable. ``NaN`` is unreadable.
    """
    return F.coalesce(~_col(text).rlike(MISSING_OR_DECIMAL_PATTERN), F.lit(False))


def observation_date(text: str | Column = "obs_date") -> Column:
    """The trimmed text as a date when it is an existing ``YYYY-MM-DD`` day, else NULL.

    Day-first text, impossible days such as ``1931-02-30``, blanks and NULL
    give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
