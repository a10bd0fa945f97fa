"""HTTP message splitting on small made-up blocks."""

import pytest

from crawlframe.operators.extract import http_message_split

HTTP = "application/http; msgtype=response"

CASES = [
    # (block_type, block, has_http, status, headers, content_type, http_date, payload)
    (HTTP, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>x</p>",
     True, 200, [("Content-Type", "text/html")], "text/html", None, b"<p>x</p>"),
    (HTTP, b"HTTP/1.0 404 Not Found\r\ncontent-type:\t text/html \t\r\nDATE: Tue, 15 Nov 2016 14:07:09 GMT\r\n\r\n",
     True, 404, [("content-type", "text/html"), ("DATE", "Tue, 15 Nov 2016 14:07:09 GMT")],
     "text/html", "Tue, 15 Nov 2016 14:07:09 GMT", b""),
    ("application/http; msgtype=request", b"GET /a?b HTTP/1.1\r\nHost: example.com\r\n\r\n",
     True, None, [("Host", "example.com")], None, None, b""),
    (HTTP, b"HTTP/1.1 200 OK\r\nno colon here\r\nA: 1\r\nA: 2\r\n\r\nbody",
     True, 200, [("A", "1"), ("A", "2")], None, None, b"body"),
    (HTTP, b"HTTP/1.1 301 Moved\r\nLocation: /x", True, 301, [("Location", "/x")], None, None, b""),
    (" Application/HTTP ;x", b"HTTP/1.1 200 OK\r\n\r\n", True, 200, [], None, None, b""),
    (HTTP, b"not an http message\r\n\r\nbody", False, None, None, None, None, None),
    ("application/warc-fields", b"HTTP/1.1 200 OK\r\n\r\n", False, None, None, None, None, None),
    (None, b"HTTP/1.1 200 OK\r\n\r\n", False, None, None, None, None, None),
    (HTTP, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n\xf5\r\n\r\nmore", True, 200,
     [("Content-Type", "text/html")], "text/html", None, b"\xf5\r\n\r\nmore"),
]


@pytest.mark.parametrize("case", CASES, ids=range(len(CASES)))
def test_split(spark, case):
    block_type, block, has_http, status, headers, content_type, http_date, payload = case
    df = spark.createDataFrame([(block_type, bytearray(block))], "block_type string, block binary")
    row = http_message_split(df).first()
    assert row.has_http is has_http
    assert row.status == status
    if headers is None:
        assert row.http_headers is None
    else:
        assert [(h.name, h.value) for h in row.http_headers] == headers
    assert row.content_type == content_type
    assert row.http_date == http_date
    assert (bytes(row.payload) if row.payload is not None else None) == payload
