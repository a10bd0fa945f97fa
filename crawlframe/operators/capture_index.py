"""The capture index of a set of archives: where every capture of a URL lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import url
from crawlframe.functions.dates import utc_wall_clock
from crawlframe.operators.extract import http_message_split

CAPTURE_TYPES = ("response", "revisit", "resource")
REVISIT = "warc/revisit"

# Hosts that are not turned round: addresses.
_ADDRESS = r"^(\[.*|[0-9.]+)$"


def surt_key(uri: Column) -> Column:
    """The sort key of a URL: host parts in reverse order, then path and query.

    ``http://www.Example.org/a?b`` gives ``org,example,www)/a?b``, so the pages of a
    domain stand together.  Protocol, port, user and fragment do not matter.
    URIs that cannot be split are their own keys.
    """
    parts = url.url_parts(uri)
    host = F.lower(parts["host"])
    turned = F.when(host.rlike(_ADDRESS), host).otherwise(F.array_join(F.reverse(F.split(host, r"\.", -1)), ","))
    path = F.when(F.coalesce(parts["path"], F.lit("")) == "", F.lit("/")).otherwise(parts["path"])
    query = F.when(F.coalesce(parts["query"], F.lit("")) == "", F.lit("")).otherwise(F.concat(F.lit("?"), parts["query"]))
    return F.when(parts["ok"], F.concat(turned, F.lit(")"), path, query)).otherwise(uri)


def capture_index(records: DataFrame) -> DataFrame:
    """One row for every capture among scanned records: what it is and where it lies.

    Captures are whole response, revisit and resource records with a target URI.
    The index holds ``urlkey`` (see :func:`surt_key`), ``timestamp`` (UTC,
    ``yyyyMMddHHmmss``), ``url``, ``mime``, ``status``, ``digest``, ``source_file``,
    ``record_index`` and ``offset``, from where the record can be read alone.
    """
    captures = records.where(F.col("warc_type").isin(*CAPTURE_TYPES) & F.col("target_uri").isNotNull() & ~F.col("read_error"))
    split = http_message_split(captures)
    declared = F.when(F.col("has_http"), F.col("content_type")).otherwise(F.col("block_type"))
    mime = F.lower(F.trim(F.substring_index(declared, ";", 1)))
    return split.select(
        surt_key(F.col("target_uri")).alias("urlkey"),
        F.date_format(utc_wall_clock(F.col("warc_date")), "yyyyMMddHHmmss").alias("timestamp"),
        F.col("target_uri").alias("url"),
        F.when(F.col("warc_type") == "revisit", F.lit(REVISIT)).otherwise(mime).alias("mime"),
        "status",
        F.col("payload_digest").alias("digest"),
        "source_file",
        "record_index",
        F.col("record_offset").alias("offset"),
    )


def write_capture_index(index: DataFrame, path: str) -> None:
    """Write an index as Parquet files that follow each other in the order of URL key and time.

    A lookup of one key reads the few row groups whose range holds it.
    """
    order = ["urlkey", "timestamp", "source_file", "record_index"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
