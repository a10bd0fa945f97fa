"""Link resolution against the standard library, and the link graph on hand-made pages."""

from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.links import absolute_web_url, anchor_targets, reference_parts
from crawlframe.operators.extract import extract_html
from crawlframe.operators.links import captured_urls, crawl_frontier, page_link_graph

from test_audits import frame, message, record

BASE = "http://a/b/c/d;p?q"
REFERENCES = [
    "g", "./g", "g/", "/g", "//g", "?y", "g?y", "#s", "g#s", "g?y#s", ";x", "g;x", "g;x?y#s", "", ".", "./", "..", "../",
    "../g", "../..", "../../", "../../g", "../../../g", "/./g", "/../g", "g.", ".g", "g..", "..g", "./../g", "./g/.", "g/./h",
    "g/../h", "g;x=1/./y", "g?y/./x", "g?y/../x", "g#s/../x", "http://h",
]


def resolve(spark, pairs):
    df = spark.createDataFrame(pairs, "base string, link string")
    url = absolute_web_url(reference_parts(F.col("base")), reference_parts(F.col("link")))
    return {(r.base, r.link): r.url for r in df.select("base", "link", url.alias("url")).collect()}


def test_references_resolve_as_the_standard_says(spark):
    got = resolve(spark, [(BASE, link) for link in REFERENCES])
    for link in REFERENCES:
        want = urldefrag(urljoin(BASE, link))[0]
        want += "/" if want.count("/") == 2 else ""
        assert got[BASE, link] == want, link


@pytest.mark.parametrize(
    "base, link, want",
    [
        ("HTTP://Example.COM", "x", "http://example.com/x"),
        ("http://h/A?q", "", "http://h/A?q"),
        ("http://h/a", "https://h/a/../b", "https://h/b"),
        ("http://h/a", "mailto:x@y", None),
        ("http://h/a", "javascript:void(0)", None),
        ("urn:x", "g", None),
        ("http://h/a//b", "../c", "http://h/a/c"),
    ],
)
def test_special_references(spark, base, link, want):
    assert resolve(spark, [(base, link)])[base, link] == want


def test_anchors(spark):
    html = """<a href="/x?a=1&amp;b=2">x</a> <A class='c'\nHREF = ' y '>y</A> <abbr href="no"> <a data-href="no" > <!-- <a href='z'> -->"""
    assert spark.createDataFrame([(html,)], "h string").select(anchor_targets(F.col("h"))).first()[0] == ["/x?a=1&b=2", "y", "z"]


def test_graph_and_frontier(spark):
    page = message(b'<a href="/b#top">b</a><a href="/b">b</a><a href="HTTP://Other.example">o</a><a href="a">self</a>')
    rows = [
        record("f", 1, page, uri="http://h.example/a"),
        record("g", 1, page, uri="http://h.example/a"),
        record("f", 2, message(b'<a href="//other.example/">o</a>'), uri="http://h.example/c"),
        record("f", 3, message(b"no links"), uri=" http://H.example/b#x "),
    ]
    records = frame(spark, rows)
    graph = page_link_graph(extract_html(records))
    assert sorted(map(tuple, graph.collect())) == [
        ("http://h.example/a", "http://h.example/a"),
        ("http://h.example/a", "http://h.example/b"),
        ("http://h.example/a", "http://other.example/"),
        ("http://h.example/c", "http://other.example/"),
    ]
    assert list(map(tuple, crawl_frontier(graph, captured_urls(records)).collect())) == [("http://other.example/", "other.example", 2)]
