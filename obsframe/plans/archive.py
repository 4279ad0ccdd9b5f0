"""Archive bookkeeping: listings, downloads, landed files and their loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.parse import MEASURES, READING_COLUMNS, observation_date
from obsframe.operators import fetch
from obsframe.operators.quality import latest_per_station_day
from obsframe.operators.typed import measure_columns
from obsframe.plans.common import codes, output_folder, readings
from obsframe.sources import csv_files as csv
from obsframe.sources.layout import read_by_year, with_year_field, write_by_year, write_partitioned
from obsframe.sources.listing import listing_manifest as manifest_of
from obsframe.sources.tables import read_table


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest_of(read_table(spark, root, "listing_pages", spread_small=True), row_tag="tr", skip=3)


def listing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file of every fetched year page: ``page_id, pos, file_name, file_url``."""
    return _manifest(spark, root)


def fetch_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files that still have to be fetched after a stopped run."""
    return fetch.resume_plan(_manifest(spark, root), read_table(spark, root, "fetch_log"))


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Download attempts summarised per year folder."""
    return fetch.status_by_year(read_table(spark, root, "fetch_log"))


def fetch_retry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Number of files per (attempts needed, outcome)."""
    return fetch.retry_profile(read_table(spark, root, "fetch_log"))


def manifest_vs_landed(spark: SparkSession, root: str) -> DataFrame:
    """Listed files against downloaded copies, per year and file name."""
    return fetch.manifest_vs_landed(_manifest(spark, root), read_table(spark, root, "csv_files", spread_small=True))


def csv_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Header and line checks of every downloaded file."""
    return csv.validate_files(read_table(spark, root, "csv_files", spread_small=True))


def land_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest copy of each downloaded path into ``<year>/<file_name>``; one row per file.

    The landing manifest is stored next to the year folders (``files`` and
    ``manifest`` under the job's output folder).
    """
    out = output_folder(spark, "land_csv_files")
    landed = csv.land_files(read_table(spark, root, "csv_files", spread_small=True), f"{out}/files")
    return csv.store_manifest(landed, f"{out}/manifest")


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Land the downloaded files in a new folder, read them back and store every line with its ``status``."""
    out = output_folder(spark, "load_observations")
    landed = csv.land_files(read_table(spark, root, "csv_files", spread_small=True), f"{out}/files")
    manifest = csv.store_manifest(landed, f"{out}/manifest")
    lines = csv.sorted_lines(csv.split_lines(csv.read_landed(manifest, f"{out}/files")))
    write_partitioned(lines, f"{out}/lines", "status", gather=False)
    return spark.read.schema(lines.schema).parquet(f"{out}/lines")


def load_observations(spark: SparkSession, root: str) -> DataFrame:
    """Land the downloaded files, read the year folders back and load them by header name.

    Loaded rows and rejected lines are stored in one pass as one table with a
    ``status`` folder each; the loaded rows are returned. Loaded plus rejected
    lines equal the data lines of the landed files; rejected files without any
    are recorded too.
    """
    return _stored_lines(spark, root).where(F.col("status") == "loaded").select(*csv.LOADED_NAMES, "path")


def rejected_observation_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that :func:`load_observations` leaves out: ``path, line_no, line, reason``."""
    return _stored_lines(spark, root).where(F.col("status") == "rejected").select("path", "line_no", "line", "reason")


def scan_csv_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The latest copy of every downloaded file as one table of text, by header name; no line is rejected."""
    return csv.rows_by_header(csv.latest_copies(read_table(spark, root, "csv_files", spread_small=True)))


def combined_observations(spark: SparkSession, root: str) -> DataFrame:
    """Loaded readings and downloaded files as one typed table, stored by year: the latest delivery per station and day.

    Both sources compete by delivery time. Undated rows and those of the unknown
    station all stay; rows equal in every column appear once. Undated rows have a
    folder of their own. Lines that cannot be loaded are kept under ``lines`` with
    their path and reason.
    """
    out = output_folder(spark, "combined_observations")
    files = read_table(spark, root, "csv_files", spread_small=True)
    lines = csv.sorted_lines(csv.split_lines(csv.latest_copies(files)))
    write_partitioned(lines, f"{out}/lines", "status", gather=False)
    loaded = spark.read.schema(lines.schema).parquet(f"{out}/lines").where(F.col("status") == "loaded")
    # The latest copy of a path is the one fetched last, so its time needs no file bodies.
    fetched = files.groupBy("path").agg(F.max("fetched_at").alias("loaded_at"))
    text = ["station", "obs_date", "loaded_at", *MEASURES]
    delivered = (
        readings(spark, root)
        .select(*text, F.lit("readings").alias("source"))
        .unionByName(loaded.join(fetched, "path").select(*text, F.lit("files").alias("source")))
    )
    typed = delivered.select(
        "station",
        observation_date().alias("date"),
        "source",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *measure_columns(MEASURES, codes(spark, root)),
    )
    table = latest_per_station_day(typed).select(
        "station", "date", F.year("date").alias("year"), "source", F.col("loaded_at").alias("delivered_at"), *MEASURES
    )
    write_partitioned(table, f"{out}/observations", "year")
    return read_by_year(spark, f"{out}/observations", table.schema).select(*table.columns)


def write_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily readings in one folder per observation year and read them back.

    A filter on ``year`` of the result reads only that year's folder.
    """
    out = output_folder(spark, "write_by_year")
    r = readings(spark, root).select(*READING_COLUMNS)
    write_by_year(r, out, observation_date())
    return read_by_year(spark, out, with_year_field(r.schema)).select(*READING_COLUMNS, F.col("year"))
