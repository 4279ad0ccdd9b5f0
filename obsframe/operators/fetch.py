"""Download bookkeeping: attempts per file, progress per year folder, what is left to fetch.

``fetch_log`` holds one row per download attempt of a file URL: the attempt
number, start and end times, HTTP status (NULL when the run stopped mid
transfer) and bytes received. Everything is aggregated first per file URL,
then per year or per outcome, so each shuffle carries partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.sources.listing import year_of_url


def per_file(fetch_log: DataFrame) -> DataFrame:
    """One row per (year, file URL): attempts, outcome flags, bytes of successful attempts, last status."""
    ok = F.col("status") == 200
    return fetch_log.groupBy("year", "file_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("done"),
        F.coalesce(F.bool_and(F.col("status").isNotNull() & ~ok), F.lit(False)).alias("failed"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("interrupted"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.max_by(F.col("status"), F.struct("started_at", "fetch_id")).alias("last_status"),
    )


def status_by_year(fetch_log: DataFrame) -> DataFrame:
    """Per year folder: files, done, failed, interrupted attempts, attempts and bytes received."""
    return (
        per_file(fetch_log)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("done"), 1)).alias("done"),
            F.count(F.when(F.col("failed"), 1)).alias("failed"),
            F.sum("interrupted").cast("long").alias("interrupted_attempts"),
            F.sum("attempts").cast("long").alias("attempts"),
            F.sum("bytes").cast("long").alias("bytes"),
        )
    )


def retry_profile(fetch_log: DataFrame) -> DataFrame:
    """How many files needed how many attempts, by outcome: ``attempts, done, files``.

    Files are distinct URLs, whatever year folder their attempts name.
    """
    ok = F.col("status") == 200
    urls = fetch_log.groupBy("file_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("done"),
    )
    return urls.groupBy("attempts", "done").agg(F.count(F.lit(1)).alias("files"))


def resume_plan(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Manifest files still to fetch: ``file_url, attempts, last_status``.

    A file is done when some attempt for the same URL (exact text) returned
    200. ``last_status`` is the status of the latest attempt (ties: the larger
    ``fetch_id``), NULL when there was none or it was interrupted. Log rows
    for files outside the manifest are ignored. Running the download again
    over this list fetches only what is missing.
    """
    ok = F.col("status") == 200
    urls = fetch_log.groupBy("file_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("done"),
        F.max_by(F.col("status"), F.struct("started_at", "fetch_id")).alias("last_status"),
    )
    wanted = manifest.select("file_url").distinct()
    return (
        wanted.join(urls, "file_url", "left")
        .where(~F.coalesce(F.col("done"), F.lit(False)))
        .select(
            "file_url",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            F.col("last_status").cast("int").alias("last_status"),
        )
    )


def manifest_vs_landed(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files next to downloaded copies: ``year, file_name, listed, copies``.

    The manifest's year is the folder year in the page URL. One row per
    (year, file name) found in either; ``copies`` counts downloaded rows.
    """
    listed = (
        manifest.select(year_of_url(F.col("file_url")).alias("year"), "file_name")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    copies = files.groupBy(F.col("year").cast("int").alias("year"), "file_name").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return listed.join(copies, ["year", "file_name"], "full_outer").select(
        "year",
        "file_name",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
    )
