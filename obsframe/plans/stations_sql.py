"""DuckDB SQL stating what the jobs of :mod:`obsframe.plans.stations` return."""

from __future__ import annotations

from obsframe.plans.quality_sql import MERGED_STATION_DAYS_SQL
from obsframe.plans.sql_parts import clean_value, code, value

_EVENTS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

STATION_DAYS_BY_YEAR_SQL = f"""
WITH m AS ({MERGED_STATION_DAYS_SQL})
SELECT station, year(date)::INTEGER AS year, count(DISTINCT date)::BIGINT AS days, min(date) AS first_day,
  max(date) AS last_day, count(DISTINCT CASE WHEN {clean_value('temp')} IS NOT NULL THEN date END)::BIGINT AS temp_days
FROM m WHERE date IS NOT NULL AND station <> '99999999999' GROUP BY station, year(date)
"""

WEATHER_EVENTS_BY_MONTH_SQL = f"""
WITH m AS ({MERGED_STATION_DAYS_SQL}),
f AS (SELECT station, date, {", ".join(f"max(substr(trim(frshtt), {i + 1}, 1)) AS {e}" for i, e in enumerate(_EVENTS))}
      FROM m WHERE date IS NOT NULL AND station <> '99999999999' AND regexp_full_match(trim(frshtt), '[01]{{6}}') GROUP BY station, date)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*)::BIGINT AS station_days,
  {", ".join(f"count(*) FILTER (WHERE {e} = '1')::BIGINT AS {e}" for e in _EVENTS)}
FROM f GROUP BY 1, 2
"""

TEMPERATURE_RANGE_CHECK_SQL = f"""
WITH m AS ({MERGED_STATION_DAYS_SQL}),
t AS (SELECT station, date, {clean_value('temp')} AS t, {clean_value('max_temp')} AS hi, {clean_value('min_temp')} AS lo
      FROM m WHERE date IS NOT NULL)
SELECT station, year(date)::INTEGER AS year, count(*)::BIGINT AS checked,
  count(*) FILTER (WHERE hi < t)::BIGINT AS max_below_mean, count(*) FILTER (WHERE lo > t)::BIGINT AS min_above_mean,
  count(*) FILTER (WHERE lo > hi)::BIGINT AS min_above_max
FROM t WHERE t IS NOT NULL AND hi IS NOT NULL AND lo IS NOT NULL GROUP BY station, year(date)
"""

PRECIPITATION_FLAGS_PROFILE_SQL = f"""
WITH m AS ({MERGED_STATION_DAYS_SQL}),
t AS (SELECT year(date)::INTEGER AS year, coalesce(trim(prcp_attributes), '') AS flag, {value('prcp')} AS v,
             {value('prcp')} = {code('prcp')} AS is_code FROM m WHERE date IS NOT NULL)
SELECT year, flag, count(*)::BIGINT AS readings, count(*) FILTER (WHERE v IS NOT NULL AND is_code)::BIGINT AS codes,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(is_code, false))::BIGINT AS amounts,
  count(*) FILTER (WHERE v IS NULL)::BIGINT AS unreadable,
  sum(v) FILTER (WHERE v IS NOT NULL AND NOT coalesce(is_code, false)) AS total
FROM t GROUP BY year, flag
"""
