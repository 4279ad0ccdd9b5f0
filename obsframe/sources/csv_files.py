"""Downloaded CSV files: validation, landing in year folders, loading by header name.

Each downloaded file is one station-year: a quoted header line and one quoted
line per day. A file therefore holds at most a few hundred lines, and the
jobs here handle a file as one row (its whole text), splitting it into lines
with Spark's array functions. Nothing is shuffled except the choice of the
latest copy of a path.

Line rules: lines end at LF and a trailing CR is dropped; a leading
byte-order mark is ignored; empty lines are ignored. A data line is good when
it is exactly 28 double-quoted fields separated by commas with no quote
inside a field. A file whose first line is not the standard header is
rejected whole, so a file with reordered columns is never bound by position.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.sources.settings import session_setting

# The 28 column names of a daily-summary file, in file order.
HEADER_NAMES = (
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
    "TEMP", "TEMP_ATTRIBUTES", "DEWP", "DEWP_ATTRIBUTES", "SLP", "SLP_ATTRIBUTES",
    "STP", "STP_ATTRIBUTES", "VISIB", "VISIB_ATTRIBUTES", "WDSP", "WDSP_ATTRIBUTES",
    "MXSPD", "GUST", "MAX", "MAX_ATTRIBUTES", "MIN", "MIN_ATTRIBUTES",
    "PRCP", "PRCP_ATTRIBUTES", "SNDP", "FRSHTT",
)

# The standard header line: every name double-quoted, joined by commas.
STANDARD_HEADER = ",".join(f'"{n}"' for n in HEADER_NAMES)

# Loaded column name of each header name: lower case; DATE, MAX and MIN renamed.
LOADED_NAMES = tuple(
    {"DATE": "obs_date", "MAX": "max_temp", "MIN": "min_temp"}.get(n, n.lower()) for n in HEADER_NAMES
)

GOOD_LINE_PATTERN = r'^"[^"]*"(?:,"[^"]*"){%d}\z' % (len(HEADER_NAMES) - 1)
FIELD_PATTERN = r'"([^"]*)"'
# The same, but the last field of a line that was cut off may lack its closing quote.
OPEN_FIELD_PATTERN = r'"([^"]*)"?'
BOM = "\ufeff"

#: Characters of file text that a task hands on at a time.
READ_AT_ONCE = 1 << 23

#: Files that a task takes from Spark at a time to write them.
WRITTEN_AT_ONCE = 32

_SAFE_NAME = re.compile(r"^[^/\\]+$")


def body_lines(body: Column) -> Column:
    """The non-empty lines of a file's text, byte-order mark and CRs removed."""
    text = F.regexp_replace(body, "^" + BOM, "")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.filter(lines, lambda line: line != "")


def _data_lines(lines: Column) -> Column:
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def validate_files(files: DataFrame, keep: tuple[str, ...] = ("file_id", "path")) -> DataFrame:
    """Check each file's header and lines: ``*keep, header_ok, data_lines, bad_lines``."""
    lines = body_lines(F.col("body"))
    data = _data_lines(lines)
    return files.select(
        *keep,
        F.coalesce(F.try_element_at(lines, F.lit(1)) == STANDARD_HEADER, F.lit(False)).alias("header_ok"),
        F.size(data).cast("long").alias("data_lines"),
        F.size(F.filter(data, lambda line: ~line.rlike(GOOD_LINE_PATTERN))).cast("long").alias("bad_lines"),
    )


def latest_copies(files: DataFrame) -> DataFrame:
    """One row per path: the copy with the latest ``fetched_at``, ties broken by the larger ``file_id``.

    The partial aggregate keeps one copy per path and task, so repeats fetched
    into the same partition are resolved before the shuffle.
    """
    pick = F.max_by(
        F.struct("file_id", "year", "file_name", "body"), F.struct("fetched_at", "file_id")
    )
    return files.groupBy("path").agg(pick.alias("k")).select("path", "k.file_id", "k.year", "k.file_name", "k.body")


def _filesystem(root: str):
    """Arrow's access to the folder ``root``, and the folder's path there."""
    from pyarrow import fs

    uri = "/" + root[len("file:"):].lstrip("/") if root.startswith("file:") else root
    filesystem, base = fs.FileSystem.from_uri(uri)
    return filesystem, base.rstrip("/")


def _write_files(root: str):
    def write(batches):
        import pandas as pd

        filesystem, base = _filesystem(root)
        made = set()
        for pdf in batches:
            for year, name, body in zip(pdf["year"], pdf["file_name"], pdf["body"]):
                if not _SAFE_NAME.match(name or "") or name in (".", ".."):
                    raise ValueError(f"unsafe file name {name!r}")
                folder = f"{base}/{int(year)}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                with filesystem.open_output_stream(f"{folder}/{name}") as out:
                    out.write(body.encode("utf-8"))
            yield pd.DataFrame({"path": pdf["path"], "file_id": pdf["file_id"], "bytes": pdf["bytes"]})

    return write


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write the latest copy of every path as ``<root>/<year>/<file_name>``, byte for byte.

    The body is written as UTF-8 exactly, including any byte-order mark, CRs
    and a cut-off last line. Writing again replaces the files. Each task writes
    its own files, so the work spreads over the cluster; ``root`` must be a
    folder every executor can reach (a shared file system or an object-store
    URI understood by Arrow). Returns the landing manifest ``path, file_id,
    bytes`` of the kept copies. The files are written when the manifest is
    evaluated; store it (:func:`store_manifest`) to write them once. Evaluating
    it again writes the same files again, so a retried task is harmless.
    """
    latest = latest_copies(files).withColumn("bytes", F.octet_length("body").cast("long"))
    return latest.mapInPandas(_write_files(root), "path string, file_id long, bytes long")


def store_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Run the landing once by storing its manifest as Parquet at ``path``; returns the stored manifest.

    File texts reach the Python workers a few at a time, so their memory does not grow with the number of files.
    """
    with session_setting(manifest.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", WRITTEN_AT_ONCE):
        manifest.write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.parquet(path)


def _read_files(root: str):
    def read(batches):
        import pandas as pd

        filesystem, base = _filesystem(root)
        for pdf in batches:
            rows, size = [], 0
            for path in pdf["path"]:
                with filesystem.open_input_stream(f"{base}/{path}") as file:
                    rows.append((path, file.read().decode("utf-8")))
                size += len(rows[-1][1])
                if size > READ_AT_ONCE:
                    yield pd.DataFrame(rows, columns=["path", "body"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["path", "body"])

    return read


def read_landed(manifest: DataFrame, root: str) -> DataFrame:
    """The files that ``manifest`` (column ``path``) lists under ``root`` as ``path, body``, one row per file.

    ``path`` is ``<year>/<file_name>``. Exactly the listed files are read,
    whatever their names: none is skipped for a leading underscore, capitals
    or spaces, and one that is gone fails the job. Files are read whole (a
    file is one station-year), so a file's header and lines stay together.
    """
    return manifest.select("path").mapInPandas(_read_files(root), "path string, body string")


def split_lines(files: DataFrame) -> DataFrame:
    """Every data line of every file with its status: ``path, line_no, line, reason``.

    ``line_no`` counts data lines from 1 after the header. ``reason`` is NULL
    for a loadable line, ``bad_header`` for every line of a file whose header
    is not the standard one, and ``bad_line`` for a malformed line. A rejected
    file without data lines has one row, whose ``line_no`` and ``line`` are
    NULL. The header check and the split run once per file, before the lines
    are exploded.
    """
    per_file = files.select("path", body_lines(F.col("body")).alias("_lines")).select(
        "path",
        F.coalesce(F.try_element_at(F.col("_lines"), F.lit(1)) == STANDARD_HEADER, F.lit(False)).alias("header_ok"),
        _data_lines(F.col("_lines")).alias("_data"),
    )
    exploded = per_file.select("path", "header_ok", F.posexplode_outer("_data").alias("pos", "line"))
    exploded = exploded.where(F.col("line").isNotNull() | ~F.col("header_ok"))
    reason = F.when(~F.col("header_ok"), F.lit("bad_header")).when(
        ~F.col("line").rlike(GOOD_LINE_PATTERN), F.lit("bad_line")
    )
    return exploded.select("path", (F.col("pos") + 1).alias("line_no"), "line", reason.alias("reason"))


def loaded_rows(lines: DataFrame) -> DataFrame:
    """The loadable lines of :func:`split_lines` as text columns named by the header, plus ``path``.

    Quotes are removed and padding is kept; an empty field is empty text.
    """
    fields = F.regexp_extract_all(F.col("line"), F.lit(FIELD_PATTERN), F.lit(1))
    good = lines.where(F.col("reason").isNull()).select("path", fields.alias("f"))
    return good.select(*[F.col("f")[i].alias(name) for i, name in enumerate(LOADED_NAMES)], "path")


def rows_by_header(files: DataFrame) -> DataFrame:
    """Every data line of every file (column ``body``) as text under the standard header names.

    A value goes to the column that its own file's header names, in whatever
    order. No line but a blank one is left out: a column that the header or a
    cut-off line lacks is NULL.
    """

    def fields(line: Column) -> Column:
        return F.regexp_extract_all(line, F.lit(OPEN_FIELD_PATTERN), F.lit(1))

    lines = files.select(body_lines(F.col("body")).alias("_lines"))
    per_file = lines.select(fields(F.try_element_at("_lines", F.lit(1))).alias("_names"), _data_lines(F.col("_lines")).alias("_data"))
    places = F.array(*[F.array_position("_names", name).cast("int") - 1 for name in HEADER_NAMES])
    rows = per_file.select(places.alias("_places"), F.explode("_data").alias("_line")).where(F.trim("_line") != "")
    split = rows.select("_places", fields(F.col("_line")).alias("_fields"))
    return split.select(*[F.get("_fields", F.col("_places")[i]).alias(name) for i, name in enumerate(HEADER_NAMES)])


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Every line of :func:`split_lines` with its fields and a ``status`` of ``loaded`` or ``rejected``.

    One table holds both outcomes, so a single pass can store the loaded
    rows and the quarantine together (partitioned by ``status``): the loaded
    text columns are NULL on rejected lines.
    """
    ok = F.col("reason").isNull()
    fields = F.when(ok, F.regexp_extract_all(F.col("line"), F.lit(FIELD_PATTERN), F.lit(1)))
    split = lines.withColumn("_fields", fields)
    return split.select(
        *[F.col("_fields")[i].alias(name) for i, name in enumerate(LOADED_NAMES)],
        "path",
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of :func:`split_lines`: ``path, line_no, line, reason`` of every line not loaded."""
    return lines.where(F.col("reason").isNotNull())
