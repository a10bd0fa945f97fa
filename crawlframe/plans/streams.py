"""Admission reports over the recorded listing of arriving archive files.

``crawl_files`` records every archive file as it became visible in the
watched folder.  Read as a stream, it shows which files the streaming
extraction reads and why it skips the others; read as a table, the same
rules give one outcome per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.plans.tables import crawl_files
from crawlframe.session import shared_work_dir
from crawlframe.streaming.admission import (
    DEFAULT_HORIZON_SECONDS,
    delay_seconds,
    file_outcome,
    is_in_flight,
    utc,
)
from crawlframe.streaming.jobs import append_to_table

# First start of the streaming extraction over this crawl.
CRAWL_SINCE = "2016-10-01T00:00:00Z"


def crawl_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``crawl_files`` table as a stream of file arrivals."""
    schema = crawl_files(spark, tables_dir).schema
    # The pattern lets the table be a folder or a single file.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/crawl_files.parque[t]")


def run_stream(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Run a stream to the end of its input into a new table and read it back."""
    base = f"{shared_work_dir(spark)}/stream-{uuid.uuid4().hex}"
    query = append_to_table(stream, f"{base}/table", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{base}/table")


def skip_in_flight(files: DataFrame) -> DataFrame:
    """Names of files without the in-flight marker."""
    return files.where(~is_in_flight(F.col("file_name"))).select("file_name")


def new_files_only(files: DataFrame, since: str = CRAWL_SINCE) -> DataFrame:
    """Files last modified at or after ``since``."""
    return files.where(F.col("modified_at") >= F.lit(utc(since))).select("file_name", "modified_at")


def late_file_horizon(files: DataFrame, max_age_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Files that became visible at most ``max_age_seconds`` after their modification."""
    micros = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    return files.where(micros <= F.lit(max_age_seconds * 1_000_000)).select(
        "file_name", delay_seconds(F.col("arrived_at"), F.col("modified_at")).alias("delay_seconds")
    )


def ignored_files(files: DataFrame, since: str = CRAWL_SINCE,
                  horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Every listed file with the admission outcome of the streaming job."""
    outcome = file_outcome(
        F.col("file_name"), F.col("modified_at"), F.col("arrived_at"), utc(since), horizon_seconds
    )
    return files.select("file_name", outcome.alias("outcome"))


def stream_skip_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded arrivals, as a stream, without in-flight copies."""
    return run_stream(spark, skip_in_flight(crawl_file_stream(spark, tables_dir)))


def stream_new_files_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded arrivals, as a stream, modified at or after the first start."""
    return run_stream(spark, new_files_only(crawl_file_stream(spark, tables_dir)))


def stream_late_file_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded arrivals, as a stream, that showed up within the horizon, with their delay."""
    return run_stream(spark, late_file_horizon(crawl_file_stream(spark, tables_dir)))


def stream_ignored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded arrival with the admission outcome of the streaming job."""
    return ignored_files(crawl_files(spark, tables_dir))


# Expected results as SQL (DuckDB dialect, tables as views of the same names).

STREAM_IGNORED_FILES_SQL = """
SELECT file_name,
       CASE WHEN contains(file_name, 'COPYING') THEN 'in_flight'
            WHEN modified_at < TIMESTAMPTZ '2016-10-01 00:00:00+00' THEN 'before_since'
            WHEN epoch_us(arrived_at) - epoch_us(modified_at) > 600000000 THEN 'too_late'
            ELSE 'read' END AS outcome
FROM crawl_files
"""

STREAM_SKIP_IN_FLIGHT_SQL = """
SELECT file_name FROM crawl_files WHERE NOT contains(file_name, 'COPYING')
"""

STREAM_NEW_FILES_ONLY_SQL = """
SELECT file_name, modified_at FROM crawl_files
WHERE modified_at >= TIMESTAMPTZ '2016-10-01 00:00:00+00'
"""

STREAM_LATE_FILE_HORIZON_SQL = """
SELECT file_name,
       CAST(floor((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM crawl_files
WHERE epoch_us(arrived_at) - epoch_us(modified_at) <= 600000000
"""
