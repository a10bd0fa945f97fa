"""Batch jobs: a folder of web archives in, page files out.

The plain job is one stage: list files, frame records, extract, write.  It
has no shuffle, so it scales with the number of archive files and executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.dates import DEFAULT_STAMP_PATTERN
from crawlframe.operators.capture_index import REVISIT, surt_key
from crawlframe.operators.extract import extract_html, kept_pages
from crawlframe.session import configure, shared_work_dir
from crawlframe.sinks import pages as sinks
from crawlframe.sources.warc import list_archives, read_records_at, scan_archives, warc_scan

OUTPUT_FORMATS = ("sequencefile", "text")

# Columns of the record table the job with a quarantine writes.
RECORD_TABLE_COLUMNS = (
    "source_file", "record_index", "record_id", "warc_type", "target_uri",
    "reject_reason", "key", "html",
)

BACKFILL_PREFIX = "backfill_"
BACKFILL_SCHEMA = "record_id string, source_file string, record_index bigint, key string, html string"


def extracted_archives(
    spark: SparkSession, input_path: str, stamp_pattern: str = DEFAULT_STAMP_PATTERN
) -> DataFrame:
    """Every record of every archive under ``input_path``, extracted."""
    configure(spark)
    return extract_html(warc_scan(spark, input_path), stamp_pattern=stamp_pattern)


def batch_extract_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sep: str = sinks.DEFAULT_SEPARATOR,
    output_format: str = "sequencefile",
    codec: str | None = None,
) -> None:
    """Extract every HTML page of the archives under ``input_path``.

    ``output_format`` ``"sequencefile"`` (the default) writes an uncompressed
    Text/Text SequenceFile unless ``codec`` is given; ``"text"`` writes gzip
    text lines ``key sep html``.  Every file is read, whatever its name.  An
    existing ``output_path`` makes the job fail before any work is done.
    """
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"output_format must be one of {OUTPUT_FORMATS}")
    sinks.require_new_output(spark, output_path)
    pages = kept_pages(extracted_archives(spark, input_path)).select("key", "html")
    if output_format == "sequencefile":
        sinks.write_sequencefile(pages, output_path, codec=codec)
    else:
        sinks.write_text(pages, output_path, sep=sep, compression=codec or "gzip")


def batch_extract_with_rejects(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    records_path: str,
    sep: str = sinks.DEFAULT_SEPARATOR,
    output_format: str = "sequencefile",
) -> None:
    """Extract pages and keep a quarantine of every rejected record.

    The archives are scanned once: every record is written to a Parquet
    record table at ``records_path``, partitioned by ``outcome`` (``kept`` or
    the reject reason).  The page output is then written from the ``kept``
    partition alone (partition pruning), and the other partitions are the
    quarantine, each row with its reason.
    """
    sinks.require_new_output(spark, output_path)
    sinks.require_new_output(spark, records_path)
    extracted = extracted_archives(spark, input_path)
    table = extracted.select(
        *RECORD_TABLE_COLUMNS, F.coalesce("reject_reason", F.lit("kept")).alias("outcome")
    )
    table.write.mode("errorifexists").partitionBy("outcome").parquet(records_path)
    pages = read_record_table(spark, records_path).where(F.col("outcome") == "kept")
    if output_format == "sequencefile":
        sinks.write_sequencefile(pages.select("key", "html"), output_path)
    else:
        sinks.write_text(pages.select("key", "html"), output_path, sep=sep)


def read_record_table(spark: SparkSession, records_path: str) -> DataFrame:
    """The record table of :func:`batch_extract_with_rejects`."""
    return spark.read.parquet(records_path)


def extract_indexed_urls(spark: SparkSession, input_path: str, index: DataFrame, urls: DataFrame) -> DataFrame:
    """Every page captured of the wanted URLs, read by way of a capture index.

    ``urls`` has one column.  URLs are matched by their key (see
    :func:`crawlframe.operators.capture_index.surt_key`).  Only the wanted records
    are read, and those of a large archive are shared among several tasks;
    wholly gzipped archives are read from their start.  Pages meet their index
    rows in a shuffle: Spark takes them for as small as the places they were read
    from, and would otherwise gather them on the driver to broadcast them.
    """
    configure(spark)
    wanted = urls.select(surt_key(F.col(urls.columns[0])).alias("urlkey")).where("urlkey is not null").distinct()
    hits = index.where(F.col("mime").isNull() | (F.col("mime") != REVISIT)).join(wanted, "urlkey")
    name = F.element_at(F.split("path", "/"), -1)
    files = list_archives(spark, input_path).select("path", name.alias("source_file"))
    places = hits.join(files, "source_file")
    records = read_records_at(places.withColumnRenamed("offset", "record_offset"))
    pages = kept_pages(extract_html(records)).select("source_file", "record_index", "key", "html")
    return pages.hint("merge").join(hits.select("source_file", "record_index", "urlkey", "timestamp", "url"), ["source_file", "record_index"])


def backfill_job(spark: SparkSession, files: DataFrame, delivered: DataFrame, output_path: str) -> str | None:
    """Deliver pages of archives that a streaming job left out, but no record twice.

    ``files`` names the archives (``path``), ``delivered`` the records the stream
    delivered (``record_id``).  What earlier runs added is read from their own
    folders, so a folder and the note of what it holds are committed as one, and
    running again after a failure or a success adds only what is missing.  Of
    several pages of a record, the one in the first file, then at the first
    position, is taken.

    Returns the new folder ``backfill_<n>`` below ``output_path`` (Parquet:
    ``record_id, source_file, record_index, key, html``), or None when there was
    nothing to add.
    """
    configure(spark)
    runs = sinks.finished_folders(spark, output_path, BACKFILL_PREFIX)
    known = delivered.select("record_id")
    if runs:
        known = known.unionByName(spark.read.parquet(*runs).select("record_id"))
    columns = ["record_id", "source_file", "record_index"]
    staged = f"{shared_work_dir(spark)}/backfill-pages-{uuid.uuid4().hex}"
    kept_pages(extract_html(scan_archives(files))).select(*columns, "key", "html").write.parquet(staged)
    pages = spark.read.parquet(staged)
    # Records are chosen by their places alone; texts move only if they are delivered.
    new = pages.select(*columns).where("record_id is not null").join(known.distinct(), "record_id", "left_anti")
    first = new.groupBy("record_id").agg(F.min(F.struct("source_file", "record_index")).alias("place")).select("record_id", "place.*")
    added = pages.join(first, columns, "left_semi")
    if first.isEmpty():
        return None
    folder = f"{output_path.rstrip('/')}/{BACKFILL_PREFIX}{len(runs) + 1:08d}"
    added.dropDuplicates(columns).write.mode("overwrite").parquet(folder)
    return folder


def read_backfill(spark: SparkSession, output_path: str) -> DataFrame:
    """All pages that :func:`backfill_job` has delivered."""
    runs = sinks.finished_folders(spark, output_path, BACKFILL_PREFIX)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], BACKFILL_SCHEMA)
