"""DuckDB SQL stating what the jobs of :mod:`obsframe.plans.climate` return."""

from __future__ import annotations

from obsframe.plans.sql_parts import clean_value, obs_date, value

_KNOWN = f"""
k AS (SELECT * FROM (SELECT *, {obs_date()} AS date FROM daily_readings WHERE station <> '99999999999') WHERE date IS NOT NULL),
l AS (SELECT * FROM k QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY station, date))"""


def _days(*measures: str) -> str:
    values = ", ".join(f"max({clean_value(m)}) AS {m}" for m in measures)
    return f"{_KNOWN},\nd AS (SELECT station, date, {values} FROM l GROUP BY station, date)"


STATION_MONTH_SUMMARY_SQL = f"""
WITH {_days("temp", "max_temp", "min_temp", "prcp")}
SELECT station, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*)::BIGINT AS days, avg(temp) AS temp_mean,
  max(max_temp) AS max_temp, min(min_temp) AS min_temp, count(prcp)::BIGINT AS prcp_days, sum(prcp) AS prcp_total
FROM d GROUP BY ALL
"""

SNOW_SEASON_BY_STATION_SQL = f"""
WITH {_days("sndp")}
SELECT station, (year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END)::INTEGER AS winter,
  min(date) FILTER (WHERE sndp > 0) AS first_snow_day, max(date) FILTER (WHERE sndp > 0) AS last_snow_day,
  count(*) FILTER (WHERE sndp > 0)::BIGINT AS snow_days
FROM d GROUP BY ALL
"""

REPORTING_GAPS_SQL = f"""
WITH {_KNOWN},
r AS (SELECT DISTINCT station, date FROM k),
n AS (SELECT station, date, lead(date) OVER (PARTITION BY station ORDER BY date) AS next FROM r)
SELECT station, (date + 1)::DATE AS gap_start, (next - 1)::DATE AS gap_end, (next - date - 1)::BIGINT AS days
FROM n WHERE next - date > 1
"""

STATION_RECORDS_SQL = f"""
WITH {_KNOWN},
v AS (SELECT station, date, 'heat' AS record, {clean_value("max_temp")} AS value, 1 AS sign FROM l
      UNION ALL SELECT station, date, 'cold', {clean_value("min_temp")}, -1 FROM l
      UNION ALL SELECT station, date, 'precipitation', {clean_value("prcp")}, 1 FROM l
      UNION ALL SELECT station, date, 'gust', {clean_value("gust")}, 1 FROM l)
SELECT station, record, value, date FROM v WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, record ORDER BY sign * value DESC, date) = 1
"""

STATION_CATALOGUE_SQL = f"""
WITH s AS (SELECT DISTINCT station FROM daily_readings WHERE station <> '99999999999'),
n AS (SELECT station, name AS v FROM daily_readings WHERE trim(name) <> ''
      QUALIFY row_number() OVER (PARTITION BY station ORDER BY loaded_at DESC, name) = 1),
{", ".join(f'''{c} AS (SELECT station, {value(c)} AS v FROM daily_readings WHERE {value(c)} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station ORDER BY loaded_at DESC, {value(c)}) = 1)''' for c in ("latitude", "longitude", "elevation"))}
SELECT s.station, n.v AS name, latitude.v AS latitude, longitude.v AS longitude, elevation.v AS elevation
FROM s LEFT JOIN n USING (station) LEFT JOIN latitude USING (station) LEFT JOIN longitude USING (station) LEFT JOIN elevation USING (station)
"""

DEW_POINT_DEPRESSION_BY_MONTH_SQL = f"""
WITH t AS (SELECT {obs_date()} AS date, {clean_value("temp")} - {clean_value("dewp")} AS v FROM daily_readings)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*)::BIGINT AS readings, avg(v) AS mean, stddev_samp(v) AS stddev
FROM t WHERE v IS NOT NULL GROUP BY 1, 2
"""

GLOBAL_TEMPERATURE_ANOMALY_SQL = f"""
WITH {_KNOWN},
p AS (SELECT station, date, floor({value("latitude")} / 5) AS y, floor({value("longitude")} / 5) AS x, max({clean_value("temp")}) AS temp
      FROM l WHERE {value("latitude")} >= -90 AND {value("latitude")} < 90 AND {value("longitude")} >= -180 AND {value("longitude")} < 180
      GROUP BY ALL),
m AS (SELECT station, y, x, year(date) AS year, month(date) AS month, avg(temp) AS mean FROM p WHERE temp IS NOT NULL GROUP BY ALL),
a AS (SELECT *, mean - avg(mean) OVER w AS anomaly FROM m
      WINDOW w AS (PARTITION BY station, y, x, month) QUALIFY count(*) OVER w >= 2),
c AS (SELECT year, month, y, x, count(*) AS series, avg(anomaly) AS anomaly, cos(radians(y * 5 + 2.5)) AS weight FROM a GROUP BY ALL)
SELECT year::INTEGER AS year, month::INTEGER AS month, sum(series)::BIGINT AS series, count(*)::BIGINT AS cells,
  sum(weight * anomaly) / sum(weight) AS anomaly
FROM c GROUP BY 1, 2
"""
