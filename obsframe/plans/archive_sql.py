"""DuckDB SQL stating what the archive jobs of :mod:`obsframe.plans.archive` return."""

from __future__ import annotations

from obsframe.plans.sql_parts import MEASURES, clean_value, obs_date

_D = obs_date()


def manifest(table: str = "listing_pages", tag: str = "tr", skip: int = 3) -> str:
    """Listed files of a page table: page_id, pos, file_name, file_url."""
    link = "(?is)<a(?:\\s[^>]*)?>(.*?)</a\\s*>"
    text = f"regexp_replace(regexp_extract(r, '{link}', 1), '<[^>]*>', '', 'g')"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "chr(160)"), ("&amp;", "&")):
        repl = char if char == "chr(160)" else "'" + char.replace("'", "''") + "'"
        text = f"replace({text}, '{entity}', {repl})"
    name = f"trim({text}, ' ' || chr(160))"
    return f"""
WITH rows AS (SELECT page_id, url, regexp_extract_all(html, '(?is)<{tag}(?:\\s[^>]*)?>(.*?)</{tag}\\s*>', 1) AS rs
              FROM {table}),
e AS (SELECT page_id, url, unnest(rs) AS r, generate_subscripts(rs, 1) - 1 AS pos FROM rows)
SELECT page_id, pos::INTEGER AS pos, {name} AS file_name, url || {name} AS file_url
FROM e WHERE pos >= {skip} AND regexp_matches(r, '(?is)<a(?:\\s[^>]*)?>')
"""


LISTING_MANIFEST_SQL = manifest()

FETCH_RESUME_PLAN_SQL = f"""
WITH m AS (SELECT DISTINCT file_url FROM ({manifest()})),
f AS (SELECT file_url, count(*) AS attempts, bool_or(coalesce(status = 200, false)) AS done,
             arg_max(status, (started_at, fetch_id)) AS last_status FROM fetch_log GROUP BY file_url)
SELECT m.file_url, coalesce(f.attempts, 0)::BIGINT AS attempts, f.last_status::INTEGER AS last_status
FROM m LEFT JOIN f USING (file_url) WHERE NOT coalesce(f.done, false)
"""

_PER_FILE = """
SELECT year, file_url, count(*) AS attempts, bool_or(coalesce(status = 200, false)) AS done,
  bool_and(status IS NOT NULL AND status <> 200) AS failed, count(*) FILTER (WHERE status IS NULL) AS interrupted,
  coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS bytes
FROM fetch_log GROUP BY year, file_url
"""

FETCH_STATUS_SUMMARY_SQL = f"""
SELECT year, count(*)::BIGINT AS files, count(*) FILTER (WHERE done)::BIGINT AS done,
  count(*) FILTER (WHERE failed)::BIGINT AS failed, sum(interrupted)::BIGINT AS interrupted_attempts,
  sum(attempts)::BIGINT AS attempts, sum(bytes)::BIGINT AS bytes
FROM ({_PER_FILE}) GROUP BY year
"""

FETCH_RETRY_PROFILE_SQL = """
WITH u AS (SELECT file_url, count(*) AS attempts, bool_or(coalesce(status = 200, false)) AS done FROM fetch_log GROUP BY file_url)
SELECT attempts::BIGINT AS attempts, done, count(*)::BIGINT AS files FROM u GROUP BY attempts, done
"""

MANIFEST_VS_LANDED_SQL = f"""
WITH l AS (SELECT DISTINCT TRY_CAST(nullif(regexp_extract(file_url, 'daily-summary/([0-9]{{4}})', 1), '') AS INTEGER) AS year,
                  file_name, true AS listed FROM ({manifest()})),
c AS (SELECT year::INTEGER AS year, file_name, count(*) AS copies FROM csv_files GROUP BY ALL)
SELECT coalesce(l.year, c.year) AS year, coalesce(l.file_name, c.file_name) AS file_name,
  coalesce(l.listed, false) AS listed, coalesce(c.copies, 0)::BIGINT AS copies
FROM l FULL OUTER JOIN c ON l.year = c.year AND l.file_name = c.file_name
"""

_HEADER = ",".join(
    f'"{n}"'
    for n in (
        "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
        "TEMP", "TEMP_ATTRIBUTES", "DEWP", "DEWP_ATTRIBUTES", "SLP", "SLP_ATTRIBUTES",
        "STP", "STP_ATTRIBUTES", "VISIB", "VISIB_ATTRIBUTES", "WDSP", "WDSP_ATTRIBUTES",
        "MXSPD", "GUST", "MAX", "MAX_ATTRIBUTES", "MIN", "MIN_ATTRIBUTES",
        "PRCP", "PRCP_ATTRIBUTES", "SNDP", "FRSHTT",
    )
)
_GOOD = '"[^"]*"(,"[^"]*"){27}'
_LINES = (
    "list_filter(list_transform(string_split(regexp_replace(body, '^' || chr(65279), ''), chr(10)), "
    "lambda l: regexp_replace(l, chr(13) || '$', '')), lambda l: l <> '')"
)

CSV_FILE_VALIDATION_SQL = f"""
WITH f AS (SELECT file_id, path, {_LINES} AS lines FROM csv_files)
SELECT file_id, path, coalesce(lines[1] = '{_HEADER}', false) AS header_ok,
  greatest(len(lines) - 1, 0)::BIGINT AS data_lines,
  len(list_filter(lines[2:], lambda l: NOT regexp_full_match(l, '{_GOOD}')))::BIGINT AS bad_lines
FROM f
"""

_LATEST = """
SELECT * FROM csv_files c WHERE (fetched_at, file_id) = (
  SELECT max((fetched_at, file_id)) FROM csv_files c2 WHERE c2.path = c.path)
"""

LAND_CSV_FILES_SQL = f"SELECT path, file_id, strlen(body)::BIGINT AS bytes FROM ({_LATEST})"

_NAMES = (
    "station, obs_date, latitude, longitude, elevation, name, temp, temp_attributes, dewp, dewp_attributes, "
    "slp, slp_attributes, stp, stp_attributes, visib, visib_attributes, wdsp, wdsp_attributes, mxspd, gust, "
    "max_temp, max_attributes, min_temp, min_attributes, prcp, prcp_attributes, sndp, frshtt"
).split(", ")

LOAD_OBSERVATIONS_SQL = f"""
WITH f AS (SELECT path, {_LINES} AS lines FROM ({_LATEST})),
ok AS (SELECT path, lines FROM f WHERE coalesce(lines[1] = '{_HEADER}', false)),
l AS (SELECT path, unnest(lines[2:]) AS line FROM ok),
g AS (SELECT path, regexp_extract_all(line, '"([^"]*)"', 1) AS x FROM l WHERE regexp_full_match(line, '{_GOOD}'))
SELECT {", ".join(f"x[{i + 1}] AS {n}" for i, n in enumerate(_NAMES))}, path FROM g
"""

WRITE_BY_YEAR_SQL = f"SELECT *, year({_D})::INTEGER AS year FROM daily_readings"

_HEADER_NAMES = _HEADER.replace('"', "").split(",")

SCAN_CSV_DATASET_SQL = f"""
WITH f AS (SELECT {_LINES} AS lines FROM ({_LATEST})),
l AS (SELECT regexp_extract_all(lines[1], '"([^"]*)"?', 1) AS names, unnest(lines[2:]) AS line FROM f),
g AS (SELECT names, regexp_extract_all(line, '"([^"]*)"?', 1) AS x FROM l WHERE trim(line) <> '')
SELECT {", ".join(f"x[list_position(names, '{n}')] AS {n}" for n in _HEADER_NAMES)} FROM g
"""

COMBINED_OBSERVATIONS_SQL = f"""
WITH f AS ({LOAD_OBSERVATIONS_SQL}),
t AS (SELECT path, max(fetched_at) AS delivered_at FROM csv_files GROUP BY path),
u AS (SELECT station, obs_date, {", ".join(MEASURES)}, 'readings' AS source, loaded_at AS delivered_at FROM daily_readings
      UNION ALL SELECT station, obs_date, {", ".join(MEASURES)}, 'files', delivered_at FROM f JOIN t USING (path)),
v AS (SELECT station, {_D} AS date, source, delivered_at, {", ".join(f"{clean_value(m)} AS {m}" for m in MEASURES)} FROM u)
SELECT DISTINCT station, date, year(date)::INTEGER AS year, source, delivered_at, {", ".join(MEASURES)}
FROM (SELECT * FROM v QUALIFY date IS NULL OR station = '99999999999'
      OR delivered_at = max(delivered_at) OVER (PARTITION BY station, date))
"""
