"""Record-level extraction: archive records in, keyed single-line HTML out.

Every step is a column expression, so one narrow projection does all the
work for a batch table and for a stream alike: no shuffle, no Python.  The
steps and their order of rejection:

1. ``read_error``: the record was cut short (block shorter than declared);
2. ``no_http``: the block carries no HTTP message;
3. ``bad_uri``: the target URI is missing or not well formed;
4. ``not_html``: the HTTP ``Content-Type`` does not contain ``text/html``
   (case-sensitive, so ``TEXT/HTML`` is dropped);
5. ``bad_charset``: the declared charset is no charset the JVM knows.

Status code, record type and duplicate keys never reject a record.

The operators return wide frames (every input column except the block, plus
all intermediate values) so that analysis queries can pick what they need.
Page columns are plain projections, which Catalyst prunes, so a query that
does not read them never cuts or decodes a payload; the few values that
decide a record's fate are always computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import charset as cs
from crawlframe.functions import dates, http, text, url

# Reasons a record yields no page, in the order they are tested.
REJECT_REASONS = ("read_error", "no_http", "bad_uri", "not_html", "bad_charset")


def _read_error(records: DataFrame) -> Column:
    """Records from an archive scan carry ``read_error``; stored rows compare lengths."""
    if "read_error" in records.columns:
        return F.coalesce(F.col("read_error"), F.lit(False))
    return F.coalesce(F.octet_length("block") < F.col("content_length"), F.lit(False))


def _complete(records: DataFrame) -> Column:
    """True when the whole declared block is present."""
    if "content_length" in records.columns:
        return F.coalesce(F.octet_length("block") == F.col("content_length"), F.lit(False))
    return ~_read_error(records)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    When a later filter is pushed below a projection, Catalyst replaces each
    column it reads by that column's whole defining expression, so a
    predicate on a value derived from the parsed HTTP head would parse the
    head again, several times over.  Columns produced by a one-element
    ``inline`` are the output of a generator and are never substituted that
    way; each stage below is computed once and then read like a stored column.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def http_start(records: DataFrame) -> DataFrame:
    """Add ``has_http`` and ``status``, and the head that they are read from.

    The helper columns ``_head`` and ``_head_end`` are for
    :func:`http_message_split`; nothing here touches headers or payload.
    """
    block = F.col("block")
    typed = http.is_http_block_type(F.col("block_type")) & block.isNotNull()
    staged = computed_once(records, {"_head_end": F.when(typed, http.head_end_position(block))})
    staged = computed_once(staged, {"_head": F.when(typed, http.http_head(block, F.col("_head_end")))})
    line = http.start_line(F.col("_head"))
    has_http = typed & F.coalesce(http.is_http_start_line(line), F.lit(False))
    return computed_once(staged, {"has_http": has_http, "status": F.when(has_http, http.status_code(line))})


def http_message_split(records: DataFrame) -> DataFrame:
    """Split each record block into HTTP start line, headers and payload.

    Adds ``has_http``, ``status``, ``http_headers``, ``content_type``,
    ``http_date`` and ``payload``; all but ``has_http`` are null for a
    record without an HTTP message.  The ``block`` column is kept.  The
    payload is a plain projection: a query that does not read it never
    copies it.
    """
    staged = http_start(records)
    has_http = F.col("has_http")
    staged = computed_once(staged, {"http_headers": F.when(has_http, http.header_list(F.col("_head")))})
    headers = F.col("http_headers")
    staged = computed_once(
        staged,
        {
            "content_type": http.header_value(headers, "Content-Type"),
            "http_date": http.header_value(headers, "Date"),
        },
    )
    payload = F.when(has_http, http.http_payload(F.col("block"), F.col("_head_end")))
    return staged.withColumn("payload", payload).drop("_head_end", "_head")


def extract_html(
    records: DataFrame,
    stamp_pattern: str = dates.DEFAULT_STAMP_PATTERN,
    tz: str = "UTC",
) -> DataFrame:
    """Turn every record into a page or a reason why it yields none.

    ``records`` needs ``target_uri``, ``block_type`` and ``block``, plus either
    ``read_error`` (from an archive scan) or ``content_length`` (stored rows).
    One output row per input row; the page columns (``key``, ``html``,
    ``protocol``, ``host``, ``path``, ``query``, ``fetched_at``, ``charset``)
    are null for rejected rows, whose ``reject_reason`` says why.

    The tests that decide the reject reason are computed once per record
    (see :func:`computed_once`); the page columns are plain projections, so a
    query that never reads ``html`` never decodes a payload.

    ``stamp_pattern`` and ``tz`` choose the key's date stamp; the default is
    the project's historical month-less 12-hour stamp in UTC.  The session must
    have :func:`crawlframe.functions.charset.enable_jvm_charsets` applied.
    """
    df = records.withColumns({"read_error": _read_error(records), "complete": _complete(records)})
    df = http_message_split(df).drop("block")
    uri = F.col("target_uri")
    has_http = F.col("has_http")
    df = computed_once(
        df,
        {
            "uri_ok": url.uri_is_well_formed(uri),
            "html_type": has_http & F.coalesce(F.col("content_type").contains("text/html"), F.lit(False)),
            "declared_charset": F.when(has_http, cs.charset_detect(F.col("content_type"))),
        },
    )
    decodable = ~F.col("read_error") & has_http & F.col("uri_ok") & F.col("html_type")
    df = computed_once(
        df,
        {
            "decodable": decodable,
            "charset_ok": F.when(decodable, cs.charset_is_supported(F.col("declared_charset"))),
        },
    )
    df = df.withColumns(
        {
            "reject_reason": F.when(F.col("read_error"), F.lit("read_error"))
            .when(~has_http, F.lit("no_http"))
            .when(~F.col("uri_ok"), F.lit("bad_uri"))
            .when(~F.col("html_type"), F.lit("not_html"))
            .when(~F.col("charset_ok"), F.lit("bad_charset")),
            "url_parts": url.url_parts(uri),
            "http_fetched_at": F.when(has_http, dates.http_date_parse(F.col("http_date"))),
        }
    )
    stamp = dates.date_stamp(F.col("http_fetched_at"), stamp_pattern, tz)
    df = df.withColumns(
        {
            "any_key": F.when(
                uri.isNotNull(), F.concat_ws("::", url.url_key_from_parts(uri, F.col("url_parts")), stamp)
            ),
            "text": F.when(F.col("charset_ok"), cs.decode_with(F.col("payload"), F.col("declared_charset"))),
        }
    )
    kept = F.col("reject_reason").isNull()
    parts = F.col("url_parts")
    return df.withColumns(
        {
            "key": F.when(kept, F.col("any_key")),
            "html": F.when(kept, text.html_single_line(F.col("text"))),
            "protocol": F.when(kept, parts["protocol"]),
            "host": F.when(kept, parts["host"]),
            "path": F.when(kept, parts["path"]),
            "query": F.when(kept, parts["query"]),
            "fetched_at": F.when(kept, F.col("http_fetched_at")),
            "charset": F.when(kept, F.col("declared_charset")),
        }
    )


def kept_pages(extracted: DataFrame) -> DataFrame:
    """Drop every record extraction marked as failed (empty HTML is kept)."""
    return extracted.where(F.col("reject_reason").isNull())
