"""Selecting readings by date interval.

An interval is given as text, either whole years ``YYYY-YYYY`` (1 January of
the first year to 31 December of the last) or day-first days
``dd/mm/YYYY-dd/mm/YYYY`` (days and months may be unpadded), or as two ISO
dates. Both ends are inclusive; a reversed interval selects nothing.

The predicate compares the bare time column with typed literals, so on a
Parquet source with a real date or timestamp column it is pushed into the
scan. On timestamps the end is the start of the next day (half-open), so all
of the last day counts, and the bounds carry no time zone.

:class:`Selection` is the immutable working set of an interactive session:
setting an interval *replaces* the previous one, narrowing *adds* a range,
and resetting returns every row, including rows without a date.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_YEARS = re.compile(r"^\s*(\d{4})-(\d{4})\s*$")
_DMY = re.compile(r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})-(\d{1,2})/(\d{1,2})/(\d{4})\s*$")


@dataclass(frozen=True)
class Interval:
    """Inclusive range of days."""

    begin: dt.date
    end: dt.date


def parse_year_interval(text: str) -> Interval:
    """``YYYY-YYYY`` as 1 January of the first year to 31 December of the last."""
    m = _YEARS.match(text or "")
    if not m:
        raise ValueError(f"not a year interval YYYY-YYYY: {text!r}")
    first, last = int(m.group(1)), int(m.group(2))
    return Interval(dt.date(first, 1, 1), dt.date(last, 12, 31))


def parse_dmy_interval(text: str) -> Interval:
    """``dd/mm/YYYY-dd/mm/YYYY``, day first, both days inclusive.

    Raises ``ValueError`` for other forms and for days that do not exist.
    """
    m = _DMY.match(text or "")
    if not m:
        raise ValueError(f"not a day interval dd/mm/YYYY-dd/mm/YYYY: {text!r}")
    d1, m1, y1, d2, m2, y2 = (int(g) for g in m.groups())
    return Interval(dt.date(y1, m1, d1), dt.date(y2, m2, d2))


def parse_interval(text: str) -> Interval:
    """Either interval form; mixed or malformed text raises ``ValueError``."""
    if _YEARS.match(text or ""):
        return parse_year_interval(text)
    return parse_dmy_interval(text)


def as_date(value: str | dt.date) -> dt.date:
    """An ISO ``YYYY-MM-DD`` string or a date as a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range_predicate(t: Column, data_type: T.DataType, begin: dt.date, end: dt.date) -> Column:
    """``begin <= day(t) <= end`` for a date or timestamp column, free of time zones."""
    if isinstance(data_type, T.DateType):
        return (t >= F.lit(begin)) & (t <= F.lit(end))
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        target = "timestamp_ntz" if isinstance(data_type, T.TimestampNTZType) else "timestamp"
        lo = F.lit(begin).cast(target)
        day_after = F.date_add(F.lit(end), 1).cast(target)  # may lie beyond year 9999
        return (t >= lo) & (t < day_after)
    raise TypeError(f"time column must be a date or timestamp, not {data_type.simpleString()}")


def filter_days(df: DataFrame, time: str | Column, begin: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose time lies between two days, both inclusive. Rows without a time are dropped."""
    t = F.col(time) if isinstance(time, str) else time
    data_type = df.select(t).schema.fields[0].dataType
    return df.where(day_range_predicate(t, data_type, as_date(begin), as_date(end)))


def filter_interval(df: DataFrame, time: str | Column, text: str) -> DataFrame:
    """Rows inside an interval given as ``YYYY-YYYY`` or ``dd/mm/YYYY-dd/mm/YYYY``."""
    iv = parse_interval(text)
    return filter_days(df, time, iv.begin, iv.end)


@dataclass(frozen=True)
class Selection:
    """An immutable working set: a base frame, its time expression and the active ranges.

    ``time`` is a column name or an expression over ``base`` (for text dates,
    :func:`obsframe.functions.observation_date`). ``raw_text`` may name the
    column of ISO days, possibly padded with spaces, that ``time`` is read from;
    a filter on it lets the scan skip what cannot match. Every method returns a new
    selection; :meth:`frame` builds the lazy DataFrame.
    """

    base: DataFrame
    time: str | Column
    ranges: tuple[Interval, ...] = field(default=())
    raw_text: str | None = None

    def set_interval(self, text: str) -> Selection:
        """Replace the current interval with one given as text."""
        return replace(self, ranges=(parse_interval(text),))

    def narrow(self, begin: str | dt.date, end: str | dt.date) -> Selection:
        """Keep only rows also within ``begin``..``end`` (ISO days, inclusive)."""
        return replace(self, ranges=self.ranges + (Interval(as_date(begin), as_date(end)),))

    def reset(self) -> Selection:
        """Drop every interval: all rows again, also those without a date."""
        return replace(self, ranges=())

    def frame(self) -> DataFrame:
        df = self.base
        for iv in self.ranges:
            if self.raw_text:
                raw = F.col(self.raw_text)
                df = df.where((raw < "!") | ((raw >= iv.begin.isoformat()) & (raw < f"{iv.end.isoformat()}~")))
            df = filter_days(df, self.time, iv.begin, iv.end)
        return df
