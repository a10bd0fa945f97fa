"""Access to the service's stored tables.

A tables folder holds one Parquet dataset per table:

- ``warc_records``: one row per archive record, block included;
- ``crawl_files``: the listing of archive files as they land;
- ``page_archive``: pages extracted by earlier runs, one row per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.charset import enable_jvm_charsets


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a tables folder."""
    enable_jvm_charsets(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored archive records."""
    return read_table(spark, tables_dir, "warc_records")


def crawl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded listing of archive files as they landed."""
    return read_table(spark, tables_dir, "crawl_files")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page archive, one row per URL."""
    return read_table(spark, tables_dir, "page_archive")
