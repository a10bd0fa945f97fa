"""Page sinks write what they are given and read it back unchanged."""

import os
from collections import Counter

import pytest

from crawlframe.sinks import pages as sinks

# Made-up pages: repeated keys, empty HTML and separator-like text.
PAGES = [
    ("http::example.com::/a::null::20160715020709", "<p>a b</p>"),
    ("http::example.com::/a::null::20160715020709", "<p>a b</p>"),
    ("http::example.com::/e::null", ""),
    ("foo://example.com/p", "<p>x *_* y</p>"),
]


def frame(spark):
    return spark.createDataFrame(PAGES, "key string, html string")


@pytest.mark.parametrize("codec", [None, "gzip"])
def test_sequencefile_round_trip(spark, scratch, codec):
    out = os.path.join(scratch, "seq")
    sinks.write_sequencefile(frame(spark), out, codec=codec)
    assert Counter(tuple(r) for r in sinks.read_sequencefile(spark, out).collect()) == Counter(PAGES)


@pytest.mark.parametrize("sep", ["\t", "*_*_*_*_*_*_*_*_"])
def test_text_round_trip(spark, scratch, sep):
    out = os.path.join(scratch, "text")
    sinks.write_text(frame(spark), out, sep=sep)
    assert any(name.endswith(".gz") for name in os.listdir(out))
    assert Counter(tuple(r) for r in sinks.read_text(spark, out, sep).collect()) == Counter(PAGES)


def test_existing_output_fails_and_is_left_alone(spark, scratch):
    out = os.path.join(scratch, "taken")
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    open(marker, "w").close()
    with pytest.raises(sinks.OutputExistsError):
        sinks.write_sequencefile(frame(spark), out)
    with pytest.raises(Exception):
        sinks.write_text(frame(spark), out)
    assert os.listdir(out) == ["keep.txt"]


def test_line_without_separator(spark):
    lines = spark.createDataFrame([("no separator here",)], "value string")
    assert sinks.split_lines(lines).first() == ("no separator here", None)


def test_archive_changes_merge_in_any_order(spark, scratch):
    import datetime as dt

    from crawlframe.sinks import archive_store

    # Made-up extracted pages: two captures of one URL and one other URL.
    cols = "target_uri string, warc_type string, reject_reason string, warc_date timestamp, key string, html string"
    t1, t2 = dt.datetime(2016, 11, 1), dt.datetime(2016, 11, 2)
    first = spark.createDataFrame([("http://a", "response", None, t1, "k1", "<p>1</p>")], cols)
    second = spark.createDataFrame(
        [("http://a", "response", None, t2, "k2", "<p>2</p>"), ("http://b", "response", None, t1, "kb", "")], cols
    )
    initial = spark.createDataFrame(
        [("http://a", "old", None, "<p>0</p>"), ("http://c", "kc", t1, "<p>c</p>")],
        "url string, page_key string, fetched_at timestamp, html string",
    )
    results = []
    for order in ([first, second], [second, first]):
        root = os.path.join(scratch, f"archive-{len(results)}")
        for batch_id, batch in enumerate(order):
            archive_store.append_changes(batch, root, batch_id)
        archive_store.append_changes(order[-1], root, len(order) - 1)
        results.append(sorted(tuple(r) for r in archive_store.read_merged(spark, root, initial).collect()))
    assert results[0] == results[1]
    assert [r[:2] for r in results[0]] == [("http://a", "k2"), ("http://b", "kb"), ("http://c", "kc")]
