"""Per-URL page views: newest capture, revisits, and the stored page archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import bodies
from crawlframe.functions.charset import decode_with
from crawlframe.functions.text import html_single_line
from crawlframe.operators.positions import POSITION, positions


def _kept() -> F.Column:
    return F.col("reject_reason").isNull()


def latest_page_per_url(extracted: DataFrame) -> DataFrame:
    """The newest kept response page of each target URI.

    Newest is the greatest ``(warc_date, key, html)``; copies of one record
    are equal, so they need no de-duplication.  ``max`` over a struct is
    computed partially in every task, so a URL fetched millions of times
    sends one row per task to the shuffle.
    """
    responses = extracted.where(_kept() & (F.col("warc_type") == "response"))
    best = responses.groupBy("target_uri").agg(
        F.max(F.struct("warc_date", "key", "html")).alias("best")
    )
    return best.select("target_uri", "best.warc_date", "best.key", "best.html")


def revisit_resolution(extracted: DataFrame, *also: str) -> DataFrame:
    """Give each revisit record the HTML of the response it refers to.

    The original is the response with ``record_id`` equal to the revisit's
    ``refers_to``: a whole copy first, then the smallest file and index.  Only
    referenced responses are considered (a semi join on the referenced IDs),
    so the choice runs over a small fraction of the records.
    Columns of the revisit named in ``also`` are kept.
    """
    revisits = positions(
        extracted.where(F.col("warc_type") == "revisit"),
        "refers_to",
        F.when(F.col("uri_ok"), F.col("any_key")).alias("key"),
        *also,
    )
    referenced = revisits.select(F.col("refers_to").alias("record_id")).where(
        F.col("record_id").isNotNull()
    ).distinct()
    responses = extracted.where(F.col("warc_type") == "response").join(
        referenced, "record_id", "left_semi"
    )
    candidates = responses.select(
        "source_file",
        "record_index",
        "record_id",
        (~F.coalesce(F.col("complete"), F.lit(False))).alias("incomplete"),
        _kept().alias("kept"),
        "html",
    )
    originals = candidates.groupBy("record_id").agg(
        F.min_by(
            F.struct("kept", "html"), F.struct("incomplete", "source_file", "record_index")
        ).alias("orig")
    )
    # Revisits that name no record get keys of their own, so that they share no task.
    named = F.coalesce(revisits.refers_to, F.concat(F.lit("\0"), revisits.record_index))
    joined = revisits.join(originals, named == originals.record_id, "left")
    resolved = F.coalesce(F.col("orig.kept"), F.lit(False))
    return joined.select(
        "source_file",
        "record_index",
        "refers_to",
        resolved.alias("resolved"),
        "key",
        F.when(resolved, F.col("orig.html")).alias("html"),
        *also,
    )


def unpacked_body_pages(extracted: DataFrame) -> DataFrame:
    """Kept pages with chunked or gzipped bodies unpacked before decoding.

    ``unpacking`` is ``none``, ``done`` or ``failed``; failed pages keep the
    HTML that extraction gives.  Only encoded payloads are sent to Python.
    """
    headers, payload = F.col("http_headers"), F.col("payload")
    pages = extracted.where(_kept()).select(
        *POSITION,
        "key",
        "payload",
        "charset",
        bodies.encoding(headers, "Transfer-Encoding").alias("transfer"),
        bodies.encoding(headers, "Content-Encoding").alias("content"),
    )
    packed = (F.col("transfer").isNotNull() | F.col("content").isNotNull()) & (F.octet_length(payload) > 0)
    unpacked = pages.withColumn("packed", F.coalesce(packed, F.lit(False))).withColumn(
        "body", bodies.unpacked_body(F.when(F.col("packed"), payload), "transfer", "content")
    )
    return unpacked.select(
        *POSITION,
        "key",
        html_single_line(decode_with(F.coalesce("body", payload), F.col("charset"))).alias("html"),
        F.when(~F.col("packed"), "none").when(F.col("body").isNull(), "failed").otherwise("done").alias("unpacking"),
    ).dropDuplicates(list(POSITION))


def page_captures(extracted: DataFrame) -> DataFrame:
    """``target_uri``, ``warc_date`` and ``html`` of kept responses and of revisits that found their page."""
    columns = ["target_uri", "warc_date", "html"]
    responses = extracted.where(_kept() & (F.col("warc_type") == "response")).select(*columns)
    revisits = revisit_resolution(extracted, *columns[:2]).where(F.col("resolved") & F.col("key").isNotNull())
    return responses.unionByName(revisits.select(*columns))


def page_change_frequency(extracted: DataFrame) -> DataFrame:
    """How often the HTML of each URL changed between its captures.

    Captures are kept responses and resolved revisits, which say that the page
    was unchanged; equal ones count once.  They are compared in order of
    capture time, then HTML.  All but the rare captures of one URL at one
    moment are compared by digest alone, and days are summed up before the
    URL is, so a URL captured all the time is no single task's work.
    """
    moment = ["target_uri", "warc_date"]
    captures = page_captures(extracted).withColumn("digest", F.sha2("html", 256))
    moments = captures.select(*moment, "digest").distinct().groupBy(*moment).agg(
        F.count(F.lit(1)).alias("versions"), F.min("digest").alias("digest")
    )
    shared = moments.where("versions > 1").select(*moment)
    order = captures.join(shared, moment, "left_semi").groupBy(*moment).agg(
        F.min_by("digest", "html").alias("least"), F.max_by("digest", "html").alias("greatest")
    )
    ends = moments.join(order, moment, "left").select(
        *moment,
        "versions",
        F.floor(F.unix_seconds("warc_date") / 86400).alias("day"),
        F.coalesce("least", "digest").alias("first"),
        F.coalesce("greatest", "digest").alias("last"),
    )

    def differs(window) -> Column:
        return F.coalesce((F.lag("last").over(window) != F.col("first")).cast("int"), F.lit(0))

    days = (
        ends.withColumn("differs", differs(Window.partitionBy("target_uri", "day").orderBy("warc_date")))
        .groupBy("target_uri", "day")
        .agg(
            F.sum("versions").alias("captures"),
            F.sum(F.col("versions") - 1 + F.col("differs")).alias("changes"),
            F.min("warc_date").alias("first_capture"),
            F.max("warc_date").alias("last_capture"),
            F.min_by("first", "warc_date").alias("first"),
            F.max_by("last", "warc_date").alias("last"),
        )
        .withColumn("differs", differs(Window.partitionBy("target_uri").orderBy("day")))
    )
    urls = days.groupBy("target_uri").agg(
        F.sum("captures").alias("captures"),
        F.sum(F.col("changes") + F.col("differs")).alias("changes"),
        F.min("first_capture").alias("first_capture"),
        F.max("last_capture").alias("last_capture"),
    )
    seconds = (F.unix_micros("last_capture") - F.unix_micros("first_capture")) / 1e6
    return urls.withColumn("seconds_per_change", F.when(F.col("changes") > 0, seconds / F.col("changes")))


def archive_diff(latest: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the newest crawled page per URL with the stored archive.

    Pages are compared by digest, so the join moves no HTML.
    """
    crawl = latest.select(F.col("target_uri").alias("url"), F.col("key").alias("crawl_key"),
                          F.sha2("html", 256).alias("crawl_digest"))
    stored = archive.select("url", F.col("page_key").alias("archive_key"),
                            F.sha2("html", 256).alias("archive_digest"))
    both = crawl.join(stored, "url", "full_outer")
    state = (
        F.when(F.col("archive_key").isNull(), F.lit("new"))
        .when(F.col("crawl_key").isNull(), F.lit("gone"))
        .when(F.col("crawl_digest") == F.col("archive_digest"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("url", state.alias("state"), "crawl_key", "archive_key")


def _sorts_before(a: list[Column], b: list[Column]) -> Column:
    """Lexicographic ``a < b`` for equally long column lists; null sorts first."""
    result = F.lit(False)
    for x, y in reversed(list(zip(a, b))):
        result = (
            F.when(x.isNull() & y.isNotNull(), F.lit(True))
            .when(x.isNotNull() & y.isNull(), F.lit(False))
            .when(x.isNull() & y.isNull(), result)
            .when(x < y, F.lit(True))
            .when(x > y, F.lit(False))
            .otherwise(result)
        )
    return result


def merge_into_archive(archive: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge kept response pages into an archive of one row per URL.

    The newest capture per URL (greatest ``warc_date, key, html``) replaces
    the stored row when the stored ``(fetched_at, page_key, html)`` sorts
    before it (a null fetch time first); new URLs are added, other rows stay.
    Merging is idempotent and order-insensitive.  ``pages`` is the wide frame
    of extraction; rejected rows and non-responses are ignored.
    """
    winners = latest_page_per_url(pages).select(
        F.col("target_uri").alias("url"),
        F.col("warc_date").alias("new_at"),
        F.col("key").alias("new_key"),
        F.col("html").alias("new_html"),
    )
    stored = archive.select(
        "url",
        F.col("fetched_at").alias("old_at"),
        F.col("page_key").alias("old_key"),
        F.col("html").alias("old_html"),
    )
    both = stored.join(winners, "url", "full_outer")
    replace = F.col("new_key").isNotNull() & (
        F.col("old_key").isNull()
        | _sorts_before(
            [F.col("old_at"), F.col("old_key"), F.col("old_html")],
            [F.col("new_at"), F.col("new_key"), F.col("new_html")],
        )
    )
    return both.select(
        "url",
        F.when(replace, F.col("new_key")).otherwise(F.col("old_key")).alias("page_key"),
        F.when(replace, F.col("new_at")).otherwise(F.col("old_at")).alias("fetched_at"),
        F.when(replace, F.col("new_html")).otherwise(F.col("old_html")).alias("html"),
    )
