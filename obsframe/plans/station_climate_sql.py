"""DuckDB SQL stating what the jobs of :mod:`obsframe.plans.station_climate` return."""

from __future__ import annotations

from obsframe.plans.climate_sql import STATION_CATALOGUE_SQL, _days

_MONTHS = f"""{_days("temp")},
m AS (SELECT station, year(date) AS y, month(date) AS m, avg(temp) AS t FROM d WHERE temp IS NOT NULL GROUP BY ALL)"""

_NEAR = f"""
c AS (SELECT station, radians(latitude) AS la, radians(longitude) AS lo FROM ({STATION_CATALOGUE_SQL})
      WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
p AS (SELECT a.station, b.station AS other,
        2 * 6371 * asin(least(1, sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS km
      FROM c a JOIN c b ON a.station <> b.station)"""

EXTREME_RETURN_LEVELS_SQL = f"""
WITH {_days("max_temp", "gust", "prcp")},
v AS (UNPIVOT (SELECT station, year(date) AS y, max(max_temp) AS max_temp, max(gust) AS gust, max(prcp) AS prcp FROM d GROUP BY ALL)
      ON max_temp, gust, prcp INTO NAME measure VALUE x),
r AS (SELECT *, row_number() OVER (PARTITION BY station, measure ORDER BY x) AS i,
        count(*) OVER (PARTITION BY station, measure) AS n FROM v),
f AS (SELECT station, measure, any_value(n) AS n, avg(x) AS mean, sum((2 * i - n - 1) * x) / any_value(n * (n - 1)) / ln(2) AS scale
      FROM r WHERE n >= 5 GROUP BY ALL),
g AS (SELECT *, mean - 0.5772156649 * scale AS location FROM f)
SELECT station, measure, n::BIGINT AS years, location, scale, location - scale * ln(-ln(1 - 1 / 10)) AS level_10,
  location - scale * ln(-ln(1 - 1 / 50)) AS level_50 FROM g
"""

STATION_CLIMATE_ZONES_SQL = f"""
WITH {_days("temp", "prcp")},
y AS (SELECT *, month(date) AS m, [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month(date)] AS length FROM d),
m AS (SELECT station, m, (avg(temp) - 32) * 5 / 9 AS t, avg(prcp) * 25.4 * any_value(length) AS p FROM y GROUP BY station, m),
s AS (SELECT station, avg(t) AS temp, min(t) AS coldest, max(t) AS warmest, sum(p) AS prcp,
        sum(t) FILTER (WHERE m BETWEEN 4 AND 9) >= sum(t) FILTER (WHERE m NOT BETWEEN 4 AND 9) AS north,
        sum(p) FILTER (WHERE m BETWEEN 4 AND 9) AS april, sum(p) FILTER (WHERE m NOT BETWEEN 4 AND 9) AS october
      FROM m WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY station HAVING count(*) = 12),
h AS (SELECT *, CASE WHEN north THEN april ELSE october END / prcp AS share FROM s)
SELECT station, temp, coldest, warmest, prcp,
  CASE WHEN prcp = 0 OR prcp < 20 * temp + CASE WHEN share >= 0.7 THEN 280 WHEN share <= 0.3 THEN 0 ELSE 140 END THEN 'B'
       WHEN warmest < 10 THEN 'E' WHEN coldest >= 18 THEN 'A' WHEN coldest > 0 THEN 'C' ELSE 'D' END AS zone
FROM h
"""

STATION_TRENDS_SQL = f"""
WITH {_MONTHS},
r AS (SELECT station, y, m, round(t, 6) AS t FROM m),
p AS (SELECT a.station, b.t - a.t AS rise, b.y - a.y AS years FROM r a JOIN r b ON a.station = b.station AND a.m = b.m AND a.y < b.y),
v AS (SELECT station, sum(n * (n - 1) * (2 * n + 5) / 18) AS v FROM (SELECT station, count(*) AS n FROM r GROUP BY station, m) GROUP BY station),
s AS (SELECT station, count(*) AS pairs, median(rise / years) AS slope, sum(sign(rise)) AS s FROM p GROUP BY station)
SELECT station, pairs::BIGINT AS pairs, slope, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt(v) END::DOUBLE AS z FROM s JOIN v USING (station)
"""

STATION_BREAK_POINTS_SQL = f"""
WITH {_MONTHS},
a AS (SELECT station, make_date(y, m, 1) AS month, t - avg(t) OVER (PARTITION BY station, m) AS x FROM m
      QUALIFY count(*) OVER (PARTITION BY station, m) > 1),
s AS (SELECT station, month, count(*) OVER w AS n, row_number() OVER (w ORDER BY month) AS k, stddev_samp(x) OVER w AS s,
        avg(x) OVER (w ORDER BY month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        - avg(x) OVER (w ORDER BY month ROWS UNBOUNDED PRECEDING) AS shift,
        lead(month) OVER (w ORDER BY month) AS break_month
      FROM a WINDOW w AS (PARTITION BY station))
SELECT station, n::BIGINT AS months, k * (n - k) * shift * shift / (n * s * s) AS statistic, break_month, shift
FROM s WHERE n >= 24 AND s > 0 AND k < n QUALIFY row_number() OVER (PARTITION BY station ORDER BY statistic DESC, k) = 1
"""

HEAT_WAVES_SQL = f"""
WITH {_days("max_temp")},
v AS (SELECT station, date, max_temp AS x, strftime(date, '%m-%d') AS day FROM d WHERE max_temp IS NOT NULL),
a AS (SELECT station, date, x, unnest([strftime(date + i::INTEGER, '%m-%d') FOR i IN range(-7, 8)]) AS day FROM v),
h AS (SELECT a.station, a.date, a.x FROM a JOIN v ON a.station = v.station AND a.day = v.day
      GROUP BY ALL HAVING 10 * count(*) FILTER (WHERE v.x < a.x) >= 9 * count(*)),
r AS (SELECT *, date - row_number() OVER (PARTITION BY station ORDER BY date)::INTEGER AS run FROM h)
SELECT station, min(date) AS first_day, max(date) AS last_day, count(*)::BIGINT AS days, max(x) AS peak
FROM r GROUP BY station, run HAVING count(*) >= 3
"""

HEAVY_RAIN_EVENTS_SQL = f"""
WITH RECURSIVE {_days("prcp")}, {_NEAR},
h AS MATERIALIZED (SELECT row_number() OVER (ORDER BY date, station) AS id, station, date, prcp FROM d WHERE prcp >= 1),
e AS MATERIALIZED (SELECT a.id, b.id AS other FROM h a JOIN h b ON abs(a.date - b.date) <= 1
      WHERE a.station = b.station OR EXISTS (FROM p WHERE p.station = a.station AND p.other = b.station AND km < 300)),
w AS (SELECT id, id AS event FROM h UNION SELECT e.other, w.event FROM w JOIN e ON w.id = e.id WHERE e.other > w.event),
g AS (SELECT id, min(event) AS event FROM w GROUP BY id)
SELECT min(date) AS first_day, arg_min(station, (date, station)) AS first_station, max(date) AS last_day,
  count(DISTINCT station)::BIGINT AS stations, count(*)::BIGINT AS station_days, max(prcp) AS peak
FROM h JOIN g USING (id) GROUP BY event
"""

GAPLESS_TEMPERATURES_SQL = f"""
WITH {_days("temp")}, {_NEAR},
v AS (SELECT station, date, month(date) AS m, temp FROM d WHERE temp IS NOT NULL),
u AS (SELECT station, m, avg(temp) AS usual FROM v GROUP BY ALL),
x AS (SELECT station, date, temp - usual AS x FROM v JOIN u USING (station, m)),
s AS (SELECT station, unnest(range(min(date), max(date) + 1, INTERVAL 1 DAY))::DATE AS date FROM v GROUP BY station),
q AS (SELECT * FROM s ANTI JOIN v USING (station, date)),
e AS (SELECT q.station, q.date, sum((1 - km / 1200) * x.x) / sum(1 - km / 1200) AS x
      FROM q JOIN p ON q.station = p.station AND km < 1200 JOIN x ON x.station = p.other AND x.date = q.date GROUP BY ALL)
SELECT station, date, TRUE AS measured, temp FROM v
UNION ALL SELECT q.station, q.date, FALSE, usual + x FROM q LEFT JOIN u ON u.station = q.station AND u.m = month(q.date)
  LEFT JOIN e ON e.station = q.station AND e.date = q.date
"""
