"""Data-quality and crawl reports over extracted records.

Every function takes the wide frame of
:func:`crawlframe.operators.extract.extract_html` (or the stored records for
the ones that look at raw blocks) and returns a small report.  All of them are
hash aggregations with map-side partial aggregation, so a hot key such as a
front page fetched all the time is reduced inside each task before the
shuffle; none of them collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import charset as cs
from crawlframe.functions import http
from crawlframe.functions.digests import sha1_base32
from crawlframe.functions.text import REPLACEMENT_CHAR, count_char
from crawlframe.operators.positions import positions, seconds_between, utc_date

def _kept() -> F.Column:
    return F.col("reject_reason").isNull()


def _html_chars() -> F.Column:
    return F.length("html")


def outcome() -> F.Column:
    """The reject reason, or ``kept``."""
    return F.coalesce(F.col("reject_reason"), F.lit("kept"))


def reject_reason_counts(extracted: DataFrame) -> DataFrame:
    """Positions per archive file and outcome (``kept`` or the reject reason)."""
    return (
        positions(extracted, outcome().alias("outcome"))
        .groupBy("source_file", "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def archive_file_report(extracted: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed archive file: records, responses, pages, HTML, damage, capture range."""
    pos = positions(
        extracted,
        "warc_type",
        _kept().alias("kept"),
        F.when(_kept(), _html_chars()).alias("html_chars"),
        F.col("read_error"),
        "warc_date",
    )
    per_file = pos.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("warc_type") == "response").alias("responses"),
        F.count_if("kept").alias("pages"),
        F.sum("html_chars").alias("html_chars"),
        F.count_if("read_error").alias("damaged"),
        F.min("warc_date").alias("first_capture"),
        F.max("warc_date").alias("last_capture"),
    )
    listed = files.select("file_name")
    joined = listed.join(per_file, listed.file_name == per_file.source_file, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_name",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("responses", zero).alias("responses"),
        F.coalesce("pages", zero).alias("pages"),
        F.coalesce("html_chars", zero).cast("bigint").alias("html_chars"),
        F.coalesce("damaged", zero).alias("damaged"),
        "first_capture",
        "last_capture",
    )


def content_type_census(extracted: DataFrame) -> DataFrame:
    """HTTP positions per exact ``Content-Type`` value (null is one value)."""
    pos = positions(
        extracted.where(F.col("has_http")), "content_type", "html_type", _kept().alias("kept")
    )
    return pos.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.bool_or("html_type").alias("html"),
        F.count_if("kept").alias("kept"),
    )


def http_status_census(extracted: DataFrame) -> DataFrame:
    """Positions per HTTP status, with how many pass the HTML filter and are kept."""
    pos = positions(
        extracted.where(F.col("status").isNotNull()), "status", "html_type", _kept().alias("kept")
    )
    return pos.groupBy("status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("html_type").alias("html"),
        F.count_if("kept").alias("kept"),
    )


def charset_usage(extracted: DataFrame) -> DataFrame:
    """Per declared charset: records reaching decoding, pages, failures, replacements."""
    pos = positions(
        extracted.where(F.col("decodable")),
        "declared_charset",
        _kept().alias("kept"),
        (_kept() & F.col("html").contains(REPLACEMENT_CHAR)).alias("replaced"),
    )
    return pos.groupBy(F.col("declared_charset").alias("charset")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("kept").alias("pages"),
        F.count_if(~F.col("kept")).alias("failed"),
        F.count_if("replaced").alias("with_replacement"),
    )


def lower_host() -> F.Column:
    """The URL host, lower-cased."""
    return F.lower(F.col("host"))


def pages_per_host(extracted: DataFrame) -> DataFrame:
    """Pages, distinct URLs and HTML characters per lower-cased host."""
    pos = positions(
        extracted.where(_kept()), lower_host().alias("host"), "target_uri", _html_chars().alias("html_chars")
    )
    return pos.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("target_uri").alias("uris"),
        F.sum("html_chars").cast("bigint").alias("html_chars"),
    )


def top_hosts_by_bytes(extracted: DataFrame, limit: int = 20) -> DataFrame:
    """The hosts with the most extracted HTML, ranked 1..limit."""
    hosts = pages_per_host(extracted).where(F.col("host").isNotNull())
    order = [F.desc("html_chars"), F.desc("pages"), F.asc("host")]
    top = hosts.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host",
        "pages",
        "html_chars",
    )


def largest_pages(extracted: DataFrame, limit: int = 100) -> DataFrame:
    """The largest extracted pages by HTML characters, ranked 1..limit."""
    pos = positions(extracted.where(_kept()), "key", _html_chars().alias("html_chars"))
    order = [F.desc("html_chars"), F.asc("key"), F.asc("source_file"), F.asc("record_index")]
    top = pos.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "source_file",
        "record_index",
        "key",
        F.col("html_chars").cast("bigint").alias("html_chars"),
    )


def daily_fetch_counts(extracted: DataFrame) -> DataFrame:
    """Pages and distinct URLs per UTC day of the HTTP fetch time."""
    pos = positions(extracted.where(_kept()), utc_date(F.col("fetched_at")).alias("day"), "target_uri")
    return pos.groupBy("day").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("target_uri").alias("uris")
    )


def page_key_collisions(extracted: DataFrame) -> DataFrame:
    """Keys held by two or more kept pages, with what differs between them."""
    pos = positions(extracted.where(_kept()), "key", "target_uri", "fetched_at", "record_id")
    return (
        pos.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_distinct("target_uri").alias("uris"),
            F.count_distinct("fetched_at").alias("instants"),
            F.count_distinct("record_id").alias("records"),
        )
        .where(F.col("pages") >= 2)
    )


def page_keys(extracted: DataFrame) -> DataFrame:
    """Key of every kept position."""
    return positions(extracted.where(_kept()), "key")


def unstamped_pages(extracted: DataFrame) -> DataFrame:
    """Kept pages without a date stamp, and whether the header was absent or unreadable."""
    pos = positions(
        extracted.where(_kept() & F.col("fetched_at").isNull()), "target_uri", "http_date"
    )
    cause = F.when(F.col("http_date").isNull(), F.lit("absent")).otherwise(F.lit("unparsed"))
    return pos.select("source_file", "record_index", "target_uri", "http_date", cause.alias("cause"))


def fetch_clock_skew(extracted: DataFrame, max_skew_seconds: int = 600) -> DataFrame:
    """Responses whose HTTP ``Date`` is more than ``max_skew_seconds`` off the capture time."""
    responses = extracted.where(
        (F.col("warc_type") == "response") & F.col("has_http") & F.col("http_fetched_at").isNotNull()
    )
    pos = positions(
        responses,
        "target_uri",
        "warc_date",
        F.col("http_fetched_at").alias("fetched_at"),
        seconds_between(F.col("http_fetched_at"), F.col("warc_date")).alias("skew_seconds"),
    )
    return pos.where(F.abs("skew_seconds") > max_skew_seconds)


def replacement_char_pages(extracted: DataFrame) -> DataFrame:
    """Kept pages whose HTML holds U+FFFD, with how many."""
    pos = positions(
        extracted.where(_kept() & F.col("html").contains(REPLACEMENT_CHAR)),
        "charset",
        count_char(F.col("html"), REPLACEMENT_CHAR).cast("bigint").alias("replacements"),
    )
    return pos


def encoded_payload_pages(extracted: DataFrame) -> DataFrame:
    """Kept pages stored chunked or compressed, which extraction passes on undecoded."""
    te = http.header_value(F.col("http_headers"), "Transfer-Encoding")
    ce = http.header_value(F.col("http_headers"), "Content-Encoding")
    pages = extracted.where(_kept()).select(
        "source_file", "record_index", te.alias("transfer_encoding"),
        ce.alias("content_encoding"), "html",
    )
    encoded = pages.where(F.col("transfer_encoding").isNotNull() | F.col("content_encoding").isNotNull())
    return positions(
        encoded,
        "transfer_encoding",
        "content_encoding",
        count_char(F.col("html"), REPLACEMENT_CHAR).cast("bigint").alias("replacements"),
    )


def damaged_records(records: DataFrame) -> DataFrame:
    """Records cut short by a damaged file or marked truncated by the crawler."""
    stored = F.octet_length("block").cast("bigint")
    cut = stored < F.col("content_length")
    damaged = records.where(cut | F.col("truncated").isNotNull())
    return positions(
        damaged,
        "record_id",
        F.col("content_length").alias("declared"),
        stored.alias("stored"),
        "truncated",
        cut.alias("cut"),
    )


def _complete() -> F.Column:
    return F.octet_length("block") == F.col("content_length")


def repeated_record_ids(records: DataFrame) -> DataFrame:
    """Record IDs stored at two or more positions, and whether the copies agree.

    Blocks are compared by SHA-256 digest so that only 32 bytes per position
    are shuffled.
    """
    pos = positions(
        records,
        "record_id",
        _complete().alias("complete"),
        F.sha2(F.col("block"), 256).alias("digest"),
    )
    return (
        pos.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("source_file").alias("files"),
            F.count_if("complete").alias("complete"),
            F.coalesce(F.min("digest") == F.max("digest"), F.lit(False)).alias("same_block"),
        )
        .where(F.col("positions") >= 2)
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One stored position per record ID: whole copies first, then finished files,
    then the smallest file name and record index."""
    pos = positions(
        records,
        "record_id",
        (~F.coalesce(_complete(), F.lit(False))).alias("incomplete"),
        F.col("source_file").contains("COPYING").alias("in_flight"),
    )
    best = pos.groupBy("record_id").agg(
        F.min(F.struct("incomplete", "in_flight", "source_file", "record_index")).alias("best")
    )
    return best.select("record_id", "best.source_file", "best.record_index")


def crawl_throughput_by_hour(extracted: DataFrame, files: DataFrame) -> DataFrame:
    """Extracted pages and HTML characters per crawler and UTC hour of capture.

    Shows what the streaming job has to keep up with, so files still being
    copied, which it never reads, are left out.  Files that ``files`` does not
    list have a null crawler.
    """
    in_flight = F.coalesce(F.col("source_file").contains("COPYING"), F.lit(False))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("warc_date") / 3600) * 3600)
    pos = positions(extracted.where(_kept() & ~in_flight), hour.alias("hour"), _html_chars().alias("html_chars"))
    per_file = pos.groupBy("source_file", "hour").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("html_chars").alias("html_chars")
    )
    crawlers = files.groupBy("file_name").agg(F.min("crawler").alias("crawler"))
    listed = per_file.join(crawlers, per_file.source_file == crawlers.file_name, "left")
    return listed.groupBy("crawler", "hour").agg(
        F.sum("pages").alias("pages"), F.sum("html_chars").cast("bigint").alias("html_chars")
    )


def host_charset_mismatch(extracted: DataFrame) -> DataFrame:
    """Hosts whose pages declare a charset but decode with replacement characters.

    Counts pages whose ``Content-Type`` itself names the charset.  Compressed
    and truncated pages are left out: they show U+FFFD for other reasons.
    """
    declared = cs.declared_charset(F.col("content_type")).isNotNull()
    packed = http.header_value(F.col("http_headers"), "Content-Encoding").isNotNull()
    pages = extracted.where(
        _kept() & declared & ~packed & F.col("truncated").isNull() & F.col("host").isNotNull()
    )
    pos = positions(
        pages,
        lower_host().alias("host"),
        F.lower("charset").alias("charset"),
        count_char(F.col("html"), REPLACEMENT_CHAR).cast("bigint").alias("replacements"),
    )
    return (
        pos.groupBy("host", "charset")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("replacements") > 0).alias("mismatched"),
            F.sum("replacements").alias("replacements"),
        )
        .where(F.col("mismatched") > 0)
    )


def payload_digest_audit(messages: DataFrame) -> DataFrame:
    """Compare every stored HTTP response with the payload digest its crawler recorded.

    ``messages`` are records after ``http_message_split``.  ``state`` is
    ``undeclared``, ``unsupported`` (no SHA-1 digest), ``intact``, ``cut``
    (the record is known to be incomplete) or ``corrupt``.
    """
    declared = F.col("declared")
    cut = F.coalesce(F.octet_length("block") < F.col("content_length"), F.lit(False)) | F.col("truncated").isNotNull()
    pos = positions(
        messages.where((F.col("warc_type") == "response") & F.col("has_http")),
        F.col("payload_digest").alias("declared"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("actual"),
        cut.alias("cut"),
    )
    state = (
        F.when(declared.isNull(), F.lit("undeclared"))
        .when(~F.lower(declared).startswith("sha1:"), F.lit("unsupported"))
        .when(F.lower(declared) == F.lower("actual"), F.lit("intact"))
        .when(F.col("cut"), F.lit("cut"))
        .otherwise(F.lit("corrupt"))
    )
    return pos.select("source_file", "record_index", "declared", "actual", state.alias("state"))
