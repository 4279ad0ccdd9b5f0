"""DuckDB SQL stating what the data-quality jobs of :mod:`obsframe.plans.quality` return."""

from __future__ import annotations

from obsframe.plans.sql_parts import MEASURES, clean_value, obs_date, value

_D = obs_date()
_COLS = (
    "station, obs_date, latitude, longitude, elevation, name, temp, temp_attributes, dewp, dewp_attributes, "
    "slp, slp_attributes, stp, stp_attributes, visib, visib_attributes, wdsp, wdsp_attributes, mxspd, gust, "
    "max_temp, max_attributes, min_temp, min_attributes, prcp, prcp_attributes, sndp, frshtt, src_file, loaded_at"
)

_MERGED = f"""
WITH r AS (SELECT DISTINCT {_COLS}, {_D} AS date FROM daily_readings),
m AS (SELECT station, date, max(loaded_at) AS last FROM r
      WHERE station <> '99999999999' AND date IS NOT NULL GROUP BY station, date)
SELECT r.* FROM r LEFT JOIN m ON r.station = m.station AND r.date = m.date
WHERE r.station = '99999999999' OR r.date IS NULL OR r.loaded_at = m.last
"""

DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM daily_readings"

UPSERT_STATION_DAYS_SQL = _MERGED

MERGED_STATION_DAYS_SQL = _MERGED


def _unreadable(m: str) -> str:
    return f"({m} IS NOT NULL AND trim({m}) <> '' AND NOT regexp_full_match(trim({m}), '-?[0-9]+(\\.[0-9]+)?'))"


_BAD_COLUMNS = "concat_ws(',', " + ", ".join(f"CASE WHEN {_unreadable(m)} THEN '{m}' END" for m in MEASURES) + ")"

QUARANTINE_BAD_READINGS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN {_D} IS NULL THEN 'bad_date' WHEN {_BAD_COLUMNS} <> '' THEN 'bad_number' END AS reason,
                  {_BAD_COLUMNS} AS bad_columns FROM daily_readings)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def _profile_part(m: str) -> str:
    cls = (
        f"CASE WHEN {m} IS NULL THEN 'n' WHEN trim({m}) = '' THEN 'e' WHEN {value(m)} IS NULL THEN 'j' "
        f"WHEN {value(m)} = (SELECT {value('missing_code')} FROM measure_codes WHERE measure = '{m}') THEN 'c' ELSE 'v' END"
    )
    return f"SELECT '{m}' AS measure, year({_D})::INTEGER AS year, {cls} AS cls FROM daily_readings"


MISSING_VALUE_PROFILE_SQL = f"""
SELECT measure, year, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE cls = 'n')::BIGINT AS nulls, count(*) FILTER (WHERE cls = 'e')::BIGINT AS empties,
  count(*) FILTER (WHERE cls = 'c')::BIGINT AS codes, count(*) FILTER (WHERE cls = 'v')::BIGINT AS numbers,
  count(*) FILTER (WHERE cls = 'j')::BIGINT AS junks
FROM ({" UNION ALL ".join(_profile_part(m) for m in MEASURES)})
WHERE measure IN (SELECT measure FROM measure_codes)
GROUP BY measure, year
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH t AS (SELECT {_D} AS d, loaded_at FROM daily_readings),
x AS (SELECT year(d)::INTEGER AS year, epoch_us(loaded_at - d::TIMESTAMP) / 86400000000.0 AS delay FROM t WHERE d IS NOT NULL)
SELECT year, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 3)::BIGINT AS late_rows,
  max(delay) AS max_delay_days FROM x GROUP BY year
"""

_CHANGED = (
    "concat_ws(',', "
    + ", ".join(f"CASE WHEN count(DISTINCT coalesce({m}, chr(0) || 'null')) FILTER (WHERE at_end) > 1 THEN '{m}' END" for m in MEASURES)
    + ")"
)

CORRECTION_LOG_SQL = f"""
WITH r AS (SELECT DISTINCT {_COLS}, {_D} AS date FROM daily_readings),
k AS (SELECT *, min(loaded_at) OVER (PARTITION BY station, date) AS first_loaded_at,
             max(loaded_at) OVER (PARTITION BY station, date) AS last_loaded_at
      FROM r WHERE station <> '99999999999' AND date IS NOT NULL),
e AS (SELECT *, loaded_at = first_loaded_at OR loaded_at = last_loaded_at AS at_end FROM k)
SELECT station, date, count(*)::BIGINT AS versions, min(first_loaded_at) AS first_loaded_at,
  max(last_loaded_at) AS last_loaded_at, {_CHANGED} AS changed_columns
FROM e GROUP BY station, date HAVING count(*) >= 2
"""

CLEAN_OBSERVATIONS_BY_YEAR_SQL = f"""
WITH m AS ({_MERGED})
SELECT station, date, year(date)::INTEGER AS year, loaded_at, {", ".join(f"{clean_value(m)} AS {m}" for m in MEASURES)}
FROM m WHERE date IS NOT NULL
"""
