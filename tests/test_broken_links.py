"""Broken links on made-up pages, redirects and errors."""

import datetime as dt

from pyspark.sql import functions as F

from crawlframe.operators.broken_links import broken_links, unhealthy_answers
from crawlframe.operators.extract import http_message_split

from test_audits import UTC, frame, record

SITE = "http://h.example"


def answer(index, path, status, location=None, hour=1, uri=None):
    head = f"HTTP/1.1 {status} X\r\n" + (f"Location: {location}\r\n" if location is not None else "")
    return record("f", index, f"{head}\r\n".encode(), uri=uri or f"{SITE}{path}", at=dt.datetime(2016, 11, 1, hour, tzinfo=UTC))


ANSWERS = [
    answer(1, "/gone", 404),
    answer(2, "/fine", 200),
    answer(3, "/moved", 301, " step#part "),
    answer(4, "/step", 302, "//H.example/./gone"),
    answer(5, "/loop-a", 301, "/loop-b"),
    answer(6, "/loop-b", 301, "/loop-a"),
    answer(7, "/into-loop", 307, "/loop-a"),
    answer(8, "/self", 308, ""),
    answer(9, "/leaves", 301, "http://never.example/captured"),
    answer(10, "/mended", 500, hour=1),
    answer(11, "/mended", 200, hour=2),
    answer(12, "/tied", 503),
    answer(13, "/tied", 410),
    answer(14, "/mail", 301, "mailto:x@h.example"),
    answer(15, "/nowhere", 302),
    answer(16, "/to-fine", 301, "/fine"),
    answer(17, "", 404, uri=" HTTP://H.example/spaced#top "),
    answer(18, "/choice", 404, "/b"),
    answer(19, "/choice", 301, "/fine"),
    answer(1, "/gone", 404),
]
WANT = {
    "/gone": ("/gone", 404),
    "/moved": ("/gone", 404),
    "/step": ("/gone", 404),
    "/loop-a": None,
    "/loop-b": None,
    "/into-loop": None,
    "/self": None,
    "/tied": ("/tied", 410),
    "/spaced": ("/spaced", 404),
}


def test_links_end_at_errors_or_in_loops(spark):
    messages = http_message_split(frame(spark, ANSWERS))
    paths = {r[5].removeprefix(SITE) for r in ANSWERS if r[5].startswith(SITE)} | {"/spaced", "/unknown"}
    graph = spark.createDataFrame([(page, SITE + path) for page in ("p", "q") for path in paths], "source_uri string, link_url string")
    got = sorted(map(tuple, broken_links(graph, messages).collect()))
    ends = {path: (SITE + end[0], end[1]) if end else (None, None) for path, end in WANT.items()}
    assert got == sorted((page, SITE + path, *end) for page in ("p", "q") for path, end in ends.items())


def test_no_answers_no_broken_links(spark):
    graph = spark.createDataFrame([("p", SITE)], "source_uri string, link_url string")
    assert broken_links(graph, http_message_split(frame(spark, []))).count() == 0


def test_answers_without_a_web_url_are_left_out(spark):
    rows = frame(spark, [answer(1, "", 404, uri="urn:x"), answer(2, "/a", 404)])
    nameless = rows.withColumn("target_uri", F.when(F.col("record_index") == 1, F.col("target_uri")))
    assert unhealthy_answers(http_message_split(nameless)).count() == 0
