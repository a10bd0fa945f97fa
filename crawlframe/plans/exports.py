"""Export the pages of stored records to page files, and read them back.

These write the kept pages of a tables folder's ``warc_records`` with the
page sinks, so that downstream consumers can be fed without re-scanning
archives.  Each returns the written output read back as ``key``, ``html``.
When no output folder is given, a new one is created in the session's
shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.extract import extract_html, kept_pages
from crawlframe.plans.tables import warc_records
from crawlframe.session import shared_work_dir
from crawlframe.sinks import pages as sinks

# The key/HTML separator the project documented for text output.
DOCUMENTED_SEPARATOR = "*_*_*_*_*_*_*_*_"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_pages(extract_html(warc_records(spark, tables_dir))).select("key", "html")


def _output(spark: SparkSession, output_path: str | None, kind: str) -> str:
    return output_path or f"{shared_work_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def export_sequencefile(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write pages as a Text/Text SequenceFile (optionally compressed); read it back."""
    out = _output(spark, output_path, "pages-seq")
    sinks.write_sequencefile(_pages(spark, tables_dir), out, codec=codec)
    return sinks.read_sequencefile(spark, out)


def export_gzip_text(
    spark: SparkSession, tables_dir: str, output_path: str | None = None,
    sep: str = sinks.DEFAULT_SEPARATOR,
) -> DataFrame:
    """Write pages as gzip text lines ``key sep html``; read them back."""
    out = _output(spark, output_path, "pages-text")
    sinks.write_text(_pages(spark, tables_dir), out, sep=sep)
    return sinks.read_text(spark, out, sep)


def export_text_documented_separator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text export with the separator the project documented instead of a tab."""
    return export_gzip_text(spark, tables_dir, sep=DOCUMENTED_SEPARATOR)
