"""Archive framing: plain, per-record gzip and whole-file gzip read alike."""


import pytest

from crawlframe.operators.extract import extract_html, kept_pages
from crawlframe.sources.warc import warc_scan

from archives import http_response, record, sample_records, write


@pytest.mark.parametrize("compression", ["none", "gzip_record", "gzip_whole"])
def test_compressions_read_alike(spark, scratch, compression):
    write(scratch, "a.warc.gz", sample_records(), compression)
    rows = warc_scan(spark, scratch).orderBy("record_index").collect()
    assert [r.record_index for r in rows] == [0, 1, 2]
    assert [r.warc_type for r in rows] == ["warcinfo", "response", "response"]
    assert rows[0].target_uri is None
    assert not any(r.read_error for r in rows)
    assert b"WARC/1.0\r\n\r\nnot a header" in bytes(rows[2].block)
    pages = kept_pages(extract_html(warc_scan(spark, scratch))).select("key", "html").collect()
    assert ("http::example.com::/a::x=1::20160715020709", "<p>a b</p>") in [tuple(p) for p in pages]


def test_empty_file_gives_no_rows(spark, scratch):
    write(scratch, "empty.warc", [])
    assert warc_scan(spark, scratch).count() == 0


def test_cut_record_gives_one_read_error_row(spark, scratch):
    good = sample_records()[:2]
    cut = record("http://example.com/c", http_response(b"<p>cut</p>"), declared=500)[:-4]
    write(scratch, "cut.warc", good + [cut])
    rows = warc_scan(spark, scratch).orderBy("record_index").collect()
    assert [r.read_error for r in rows] == [False, False, True]
    assert rows[2].block is None and rows[2].target_uri == "http://example.com/c"
    reasons = extract_html(warc_scan(spark, scratch)).select("reject_reason").collect()
    assert sorted(str(r[0]) for r in reasons) == ["None", "no_http", "read_error"]


def test_every_name_is_read_including_in_flight_copies(spark, scratch):
    write(scratch, "x.warc.gz._COPYING_", sample_records())
    write(scratch, "yCOPYINGy.warc", sample_records())
    names = {r.source_file for r in warc_scan(spark, scratch).select("source_file").distinct().collect()}
    assert names == {"x.warc.gz._COPYING_", "yCOPYINGy.warc"}


def test_names_with_spaces_and_percent(spark, scratch):
    write(scratch, "a b%20c.warc", sample_records())
    names = {r.source_file for r in warc_scan(spark, scratch).select("source_file").distinct().collect()}
    assert names == {"a b%20c.warc"}


def test_header_names_are_found_whatever_their_case(spark, scratch):
    block = b"HTTP/1.0 200 OK\r\ncontent-type: text/html\r\nCONTENT-TYPE: image/png\r\n\r\n<p>x</p>"
    write(scratch, "h.warc", [record("http://example.com/h", block)])
    row = extract_html(warc_scan(spark, scratch)).select("content_type", "reject_reason", "html").first()
    assert row.content_type == "text/html" and row.reject_reason is None and row.html == "<p>x</p>"


def test_chunked_body_is_passed_on_as_stored(spark, scratch):
    body = b"5\r\n<p>x<\r\n0\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Type: text/html\r\n\r\n" + body
    write(scratch, "c.warc", [record("http://example.com/c", block)])
    row = extract_html(warc_scan(spark, scratch)).select("payload").first()
    assert bytes(row.payload) == body
