"""Reports over the stored archive records, one function per report.

Each takes a session and a tables folder and returns a lazy DataFrame; see
:mod:`crawlframe.operators.reports`, :mod:`crawlframe.operators.pages`,
:mod:`crawlframe.operators.hosts`, :mod:`crawlframe.operators.links` and
:mod:`crawlframe.operators.redirects`
for what each computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.dates import SORTABLE_STAMP_PATTERN
from crawlframe.operators import broken_links as broken, host_rank, hosts, links, pages, redirects, reports
from crawlframe.operators.extract import extract_html, http_message_split
from crawlframe.plans.tables import crawl_files, page_archive, warc_records
from crawlframe.session import shared_work_dir, ship_library


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_html(warc_records(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per archive file and outcome (``kept`` or the reject reason)."""
    return reports.reject_reason_counts(_extracted(spark, tables_dir))


def archive_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed archive file: records, responses, pages, HTML, damage, capture range."""
    return reports.archive_file_report(_extracted(spark, tables_dir), crawl_files(spark, tables_dir))


def content_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP positions per exact ``Content-Type`` value (null is one value)."""
    return reports.content_type_census(_extracted(spark, tables_dir))


def http_status_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per HTTP status, with how many pass the HTML filter and are kept."""
    return reports.http_status_census(_extracted(spark, tables_dir))


def charset_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared charset: records reaching decoding, pages, failures, replacements."""
    return reports.charset_usage(_extracted(spark, tables_dir))


def pages_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, distinct URLs and HTML characters per lower-cased host."""
    return reports.pages_per_host(_extracted(spark, tables_dir))


def top_hosts_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hosts with the most extracted HTML, ranked 1..limit."""
    return reports.top_hosts_by_bytes(_extracted(spark, tables_dir))


def largest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest extracted pages by HTML characters, ranked 1..limit."""
    return reports.largest_pages(_extracted(spark, tables_dir))


def daily_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and distinct URLs per UTC day of the HTTP fetch time."""
    return reports.daily_fetch_counts(_extracted(spark, tables_dir))


def page_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by two or more kept pages, with what differs between them."""
    return reports.page_key_collisions(_extracted(spark, tables_dir))


def sortable_page_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of kept pages with a year-month-day-hour-minute-second stamp."""
    extracted = extract_html(warc_records(spark, tables_dir), stamp_pattern=SORTABLE_STAMP_PATTERN)
    return reports.page_keys(extracted)


def unstamped_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pages without a date stamp, and whether the header was absent or unreadable."""
    return reports.unstamped_pages(_extracted(spark, tables_dir))


def fetch_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose HTTP ``Date`` is more than ``max_skew_seconds`` off the capture time."""
    return reports.fetch_clock_skew(_extracted(spark, tables_dir))


def replacement_char_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pages whose HTML holds U+FFFD, with how many."""
    return reports.replacement_char_pages(_extracted(spark, tables_dir))


def encoded_payload_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pages stored chunked or compressed, which extraction passes on undecoded."""
    return reports.encoded_payload_pages(_extracted(spark, tables_dir))


def damaged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cut short by a damaged file or marked truncated by the crawler."""
    return reports.damaged_records(warc_records(spark, tables_dir))


def repeated_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record IDs stored at two or more positions, and whether the copies agree."""
    return reports.repeated_record_ids(warc_records(spark, tables_dir))


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored position per record ID: whole copies first, then finished files,"""
    return reports.dedupe_records(warc_records(spark, tables_dir))


def crawl_throughput_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted pages and HTML characters per crawler and UTC hour of capture."""
    return reports.crawl_throughput_by_hour(_extracted(spark, tables_dir), crawl_files(spark, tables_dir))


def host_charset_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose pages declare a charset but decode with replacement characters."""
    return reports.host_charset_mismatch(_extracted(spark, tables_dir))


def payload_digest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored HTTP response against the payload digest its crawler recorded."""
    return reports.payload_digest_audit(http_message_split(warc_records(spark, tables_dir)))


def page_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which URL each extracted page links to."""
    return links.page_link_graph(_extracted(spark, tables_dir))


def host_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts by the links that other hosts give them, to decide which sites to crawl first."""
    return host_rank.host_link_rank(page_link_graph(spark, tables_dir))


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that extracted pages link to but the crawl never captured."""
    captured = links.captured_urls(warc_records(spark, tables_dir))
    return links.crawl_frontier(page_link_graph(spark, tables_dir), captured)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on extracted pages that lead to an error or a redirect loop, for those who mend them."""
    shared_work_dir(spark)
    return broken.broken_links(page_link_graph(spark, tables_dir), http_message_split(warc_records(spark, tables_dir)))


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest kept response page of each target URI."""
    return pages.latest_page_per_url(_extracted(spark, tables_dir))


def revisit_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each revisit record the HTML of the response it refers to."""
    return pages.revisit_resolution(_extracted(spark, tables_dir))


def unpacked_body_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pages with chunked or gzipped bodies unpacked before decoding."""
    ship_library(spark)
    return pages.unpacked_body_pages(_extracted(spark, tables_dir))


def page_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the HTML of each URL changed between its captures."""
    return pages.page_change_frequency(_extracted(spark, tables_dir))


def archive_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest crawled page per URL compared with the stored archive."""
    latest = pages.latest_page_per_url(_extracted(spark, tables_dir))
    return pages.archive_diff(latest, page_archive(spark, tables_dir))


def approx_distinct_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct target URIs per lower-cased host (null host is one group)."""
    return hosts.approx_distinct_urls_per_host(_extracted(spark, tables_dir))


def approx_page_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page count and approximate 50/90/99th percentile HTML length per host."""
    return hosts.approx_page_size_quantiles(_extracted(spark, tables_dir))


def approx_heavy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts holding at least ``share`` of all kept pages with a host."""
    return hosts.approx_heavy_hosts(_extracted(spark, tables_dir))


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final target and hop count of every redirecting URI, cycles detected."""
    shared_work_dir(spark)
    edges = redirects.redirect_edges(_extracted(spark, tables_dir))
    return redirects.redirect_chains(edges)


def page_archive_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge this crawl into a versioned page archive seeded from ``page_archive``.

    ``store`` is the archive folder; by default a new one in the session's
    shared work folder.  Returns the archive after the merge.
    """
    import uuid

    from crawlframe.sinks import archive_store

    root = store or f"{shared_work_dir(spark)}/page-archive-{uuid.uuid4().hex}"
    archive_store.merge_pages(
        spark, root, _extracted(spark, tables_dir), initial=page_archive(spark, tables_dir)
    )
    return archive_store.read_archive(spark, root)


def page_version_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each page with the time it was valid, from this crawl and ``page_archive``.

    ``store`` is the history's folder; by default a new one in the session's
    shared work folder.  Both are added to what it holds already.
    """
    import uuid

    from crawlframe.sinks import page_history

    root = store or f"{shared_work_dir(spark)}/page-history-{uuid.uuid4().hex}"
    crawl = pages.page_captures(_extracted(spark, tables_dir)).toDF("url", "captured_at", "html")
    archived = page_archive(spark, tables_dir).select("url", F.col("fetched_at").alias("captured_at"), "html")
    page_history.add_captures(spark, root, crawl.unionByName(archived))
    return page_history.read_history(spark, root)


# Expected results as SQL (DuckDB dialect, tables as views of the same names).

DAMAGED_RECORDS_SQL = """
SELECT DISTINCT source_file, record_index, record_id,
       content_length AS declared, octet_length(block) AS stored, truncated,
       octet_length(block) < content_length AS cut
FROM warc_records
WHERE octet_length(block) < content_length OR truncated IS NOT NULL
"""

REPEATED_RECORD_IDS_SQL = """
WITH pos AS (
  SELECT DISTINCT source_file, record_index, record_id,
         octet_length(block) = content_length AS complete, md5(block) AS digest
  FROM warc_records)
SELECT record_id, count(*) AS positions, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE complete) AS complete, count(DISTINCT digest) = 1 AS same_block
FROM pos GROUP BY record_id HAVING count(*) >= 2
"""

DEDUPE_RECORDS_SQL = """
WITH pos AS (
  SELECT DISTINCT source_file, record_index, record_id,
         coalesce(octet_length(block) = content_length, false) AS complete
  FROM warc_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
           ORDER BY complete DESC, contains(source_file, 'COPYING'), source_file, record_index) AS rn
  FROM pos)
SELECT record_id, source_file, record_index FROM ranked WHERE rn = 1
"""


def undeclared_charset_guess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guessed charset of every kept page whose ``Content-Type`` declares none."""
    from crawlframe.operators.charset_guess import guess_undeclared_charsets

    return guess_undeclared_charsets(_extracted(spark, tables_dir))
