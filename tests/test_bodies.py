"""Chunked and gzipped bodies, whole and damaged (all made up for the test)."""

import gzip

import pytest

from crawlframe.functions.bodies import unpack_body
from crawlframe.operators.extract import extract_html
from crawlframe.operators.pages import unpacked_body_pages

from test_audits import frame, message, record

ZIPPED = gzip.compress("é one".encode()) + gzip.compress(b" two")


def chunked(data, size=7, end=b"0\r\n\r\n"):
    parts = [data[i : i + size] for i in range(0, len(data), size)]
    return b"".join(b"%X;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + end


@pytest.mark.parametrize(
    "body, transfer, content, want",
    [
        (chunked(b"some text\r\n0\r\n"), "chunked", None, b"some text\r\n0\r\n"),
        (chunked(b"text") + b"trailer", "chunked", None, b"text"),
        (b"0\r\n\r\n", "chunked", None, b""),
        (chunked(b"text", end=b""), "chunked", None, None),
        (b"5\r\ntext\r\n0\r\n\r\n", "chunked", None, None),
        (b"plain", "chunked", None, None),
        (ZIPPED, None, "x-gzip", "é one two".encode()),
        (ZIPPED[:-3], None, "gzip", None),
        (ZIPPED + b"junk", None, "gzip", None),
        (b"0\r\n\r\n", "chunked", "gzip", None),
        (chunked(ZIPPED), "chunked", "gzip", "é one two".encode()),
        (b"text", None, "br", None),
        (b"text", "gzip", None, None),
    ],
)
def test_bodies(body, transfer, content, want):
    assert unpack_body(body, transfer, content) == want


def test_pages_are_unpacked_once(spark):
    rows = [
        record("f", 0, message(chunked(ZIPPED), "transfer-encoding:  Chunked ", "Content-Encoding: GZIP")),
        record("f", 1, message(b"a\tb", "Content-Encoding: identity")),
        record("f", 2, message(b"a\tb", "Content-Encoding: br")),
        record("f", 3, message(b"", "Content-Encoding: gzip")),
        record("f", 4, message(b"x", content_type="text/plain")),
    ]
    got = unpacked_body_pages(extract_html(frame(spark, rows + rows[:2]))).collect()
    assert sorted((r.record_index, r.html, r.unpacking) for r in got) == [
        (0, "é one two", "done"), (1, "a b", "none"), (2, "a b", "failed"), (3, "", "none"),
    ]
