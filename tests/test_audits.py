"""Throughput, charset mismatches, payload digests and comparisons on small hand-made records."""

import base64
import datetime as dt
import hashlib

from crawlframe.functions.charset import enable_jvm_charsets
from crawlframe.operators import pages, reports
from crawlframe.operators.extract import extract_html, http_message_split

UTC = dt.timezone.utc
SCHEMA = (
    "source_file string, record_index bigint, record_id string, warc_type string, warc_date timestamp, target_uri string, "
    "block_type string, content_length bigint, payload_digest string, truncated string, block binary"
)


def message(body: bytes, *headers: str, content_type: str = "text/html; charset=UTF-8") -> bytes:
    lines = ["HTTP/1.1 200 OK", f"Content-Type: {content_type}", *headers, "", ""]
    return "\r\n".join(lines).encode() + body


def record(file, index, block, uri="http://Example.com/a", at=dt.datetime(2016, 11, 1, 10, 59, 59, tzinfo=UTC), digest=None, truncated=None, missing=0):
    return (file, index, f"{file}-{index}", "response", at, uri, "application/http; msgtype=response", len(block) + missing, digest, truncated, bytearray(block))


def frame(spark, rows):
    enable_jvm_charsets(spark)
    return spark.createDataFrame(rows, SCHEMA)


def test_throughput_counts_each_position_once_in_its_capture_hour(spark):
    late = dt.datetime(2016, 11, 1, 11, 0, 0, tzinfo=UTC)
    one = record("a.warc", 1, message(b"four"))
    rows = [one, one, record("b.warc", 1, message(b"sixsix")), record("a.warc", 2, message(b"x"), at=late),
            record("c.warc", 1, message(b"yy")), record("a.warc._COPYING_", 1, message(b"four"))]
    files = spark.createDataFrame([("a.warc", "east"), ("b.warc", "east"), ("a.warc._COPYING_", "east")], "file_name string, crawler string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off the full hours of UTC
    try:
        result = reports.crawl_throughput_by_hour(extract_html(frame(spark, rows)), files)
        got = {(r.crawler, r.s): (r.pages, r.html_chars) for r in result.selectExpr("crawler", "unix_seconds(hour) s", "pages", "html_chars").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    ten, eleven = int(late.timestamp()) - 3600, int(late.timestamp())
    assert got == {("east", ten): (2, 10), ("east", eleven): (1, 1), (None, ten): (1, 2)}


def test_charset_mismatches_leave_out_pages_broken_for_other_reasons(spark):
    bad = b"caf\xe9 \xe9"
    rows = [
        record("a", 1, message(bad)),
        record("a", 2, message(b"fine", content_type="text/html; charset=utf-8"), uri="http://example.COM/b"),
        record("a", 3, message(bad, "Content-Encoding: gzip")),
        record("a", 4, message(bad), truncated="length"),
        record("a", 5, message(bad, content_type="text/html")),
        record("a", 6, message(b"fine"), uri="http://clean.example/"),
        record("a", 7, message(bad), uri="urn:no-host"),
    ]
    got = [tuple(r) for r in reports.host_charset_mismatch(extract_html(frame(spark, rows))).collect()]
    assert got == [("example.com", "utf-8", 2, 1, 2)]


def test_payload_digests(spark):
    body = b"<p>body</p>"
    right = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    other = "sha1:" + base64.b32encode(hashlib.sha1(b"other").digest()).decode()
    rows = [
        record("a", 1, message(body), digest=right),
        record("a", 1, message(body), digest=right),
        record("a", 2, message(body), digest=right.lower()),
        record("a", 3, message(body), digest=other),
        record("a", 4, message(body), digest=other, missing=5),
        record("a", 5, message(body), digest=other, truncated="time"),
        record("a", 6, message(body), digest="md5:abc"),
        record("a", 7, message(body)),
        record("a", 8, message(b""), digest="sha1:" + base64.b32encode(hashlib.sha1(b"").digest()).decode()),
        record("a", 9, b"no message", digest=right),
    ]
    got = sorted((r.record_index, r.state) for r in reports.payload_digest_audit(http_message_split(frame(spark, rows))).collect())
    assert got == [(1, "intact"), (2, "intact"), (3, "corrupt"), (4, "cut"), (5, "cut"), (6, "unsupported"), (7, "undeclared"), (8, "intact")]


def test_archive_comparison_states(spark):
    latest = spark.createDataFrame([("u1", "k1", "same"), ("u2", "k2", "new text"), ("u3", "k3", "x")], "target_uri string, key string, html string")
    archive = spark.createDataFrame([("u1", "o1", "same"), ("u2", "o2", "old text"), ("u4", "o4", "")], "url string, page_key string, html string")
    got = sorted(tuple(r) for r in pages.archive_diff(latest, archive).select("url", "state").collect())
    assert got == [("u1", "same"), ("u2", "changed"), ("u3", "new"), ("u4", "gone")]


def test_clock_skew_counts_from_just_over_the_limit(spark):
    at = dt.datetime(2016, 11, 1, 10, 0, 0, tzinfo=UTC)
    dates = ["Tue, 01 Nov 2016 10:10:00 GMT", "Tue, 01 Nov 2016 10:10:01 GMT", "Tue, 01 Nov 2016 09:00:00 GMT", "never"]
    rows = [record("a", i, message(b"x", f"Date: {d}"), at=at) for i, d in enumerate(dates)]
    extracted = extract_html(frame(spark, rows))
    assert sorted((r.record_index, r.skew_seconds) for r in reports.fetch_clock_skew(extracted).collect()) == [(1, 601), (2, -3600)]
    assert [(r.record_index, r.cause) for r in reports.unstamped_pages(extracted).collect()] == [(3, "unparsed")]


def test_encoded_and_replaced_pages(spark):
    rows = [
        record("a", 1, message(b"\xff\xff", "Content-Encoding: gzip")),
        record("a", 2, message(b"ok", "Transfer-Encoding: chunked")),
        record("a", 3, message(b"a\xffb")),
        record("a", 4, message(b"plain")),
    ]
    extracted = extract_html(frame(spark, rows))
    encoded = sorted((r.record_index, r.transfer_encoding, r.content_encoding, r.replacements) for r in reports.encoded_payload_pages(extracted).collect())
    assert encoded == [(1, None, "gzip", 2), (2, "chunked", None, 0)]
    assert sorted((r.record_index, r.replacements) for r in reports.replacement_char_pages(extracted).collect()) == [(1, 2), (3, 1)]
