"""Changes of pages over time, the archive merge, redirects and host windows on small hand-made records."""

import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from crawlframe.operators.extract import extract_html
from crawlframe.operators.pages import merge_into_archive, page_change_frequency
from crawlframe.operators.redirects import redirect_edges
from crawlframe.sinks import archive_store

from test_audits import UTC, frame, message, record

START = dt.datetime(2016, 11, 1, 23, 59, 50, tzinfo=UTC)


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_changes_equal_a_plain_count(spark):
    pick = random.Random(4)
    rows, captures = [], defaultdict(set)
    for i in range(150):
        uri, at, body = f"http://h.example/{pick.randrange(6)}", pick.choice([0, 1, 5, 20, 90_000, 90_001]), pick.choice(["a", "b", "é"])
        rows.append(record("f", i, message(body.encode()), uri=uri, at=after(at)))
        captures[uri].add((at, body))
    once = "http://h.example/once"
    rows.append(record("f", 200, message(b"x"), uri=once, at=after(3)))
    captures[once].add((3, "x"))
    # Revisits repeat the page they refer to; those of unknown records don't count.
    records = frame(spark, rows).withColumn("refers_to", F.lit(None).cast("string"))
    revisits = frame(spark, [record("g", i, message(b""), uri=once, at=after(100 + i)) for i in range(2)])
    refers_to = F.when(F.col("record_index") == 0, "f-200").otherwise("unknown")
    records = records.unionByName(revisits.withColumns({"warc_type": F.lit("revisit"), "refers_to": refers_to}))
    captures[once].add((100, "x"))
    want = {}
    for uri, found in captures.items():
        found = sorted(found)
        changes = sum(a[1] != b[1] for a, b in zip(found, found[1:]))
        want[uri] = (len(found), changes, (found[-1][0] - found[0][0]) / changes if changes else None)
    got = page_change_frequency(extract_html(records)).collect()
    assert {r.target_uri: (r.captures, r.changes, r.seconds_per_change) for r in got} == want


def test_archive_takes_newer_captures_once(spark, scratch):
    a, b, c = (f"http://h.example/{name}" for name in "abc")
    archive = spark.createDataFrame(
        [(a, "old a", after(0), "old"), (b, "new b", after(900), "newer than the crawl"), ("http://h.example/gone", "k", None, "kept")],
        archive_store.ARCHIVE_SCHEMA,
    )
    rows = [record("f", i, message(text), uri=uri, at=after(at)) for i, (uri, at, text) in enumerate([(a, 5, b"first"), (a, 9, b"last"), (b, 5, b"old"), (c, 5, b"c")])]
    want = {a: "last", b: "newer than the crawl", c: "c", "http://h.example/gone": "kept"}
    crawl = extract_html(frame(spark, rows))
    merged = f"{scratch}/merged"
    assert archive_store.merge_pages(spark, merged, crawl, initial=archive) == 1
    assert archive_store.merge_pages(spark, merged, crawl) == 1
    assert {r.url: r.html for r in archive_store.read_archive(spark, merged).collect()} == want
    streamed = f"{scratch}/streamed"
    for batch, part in enumerate(["record_index > 0", "record_index = 0", "record_index = 0"]):
        archive_store.append_changes(crawl.where(part), streamed, batch)
    archive_store.fold_changes(spark, streamed, archive)
    assert {r.url: r.html for r in archive_store.read_archive(spark, streamed).collect()} == want


def test_merge_rewrites_only_buckets_it_changes(spark, scratch):
    urls = [f"http://h.example/{i}" for i in range(200)]
    archive = spark.createDataFrame([(url, "k", after(i % 3), f"page {i}") for i, url in enumerate(urls)], archive_store.ARCHIVE_SCHEMA)
    nothing = extract_html(frame(spark, [record("f", 0, b"no page")]))
    assert archive_store.merge_pages(spark, scratch, nothing, initial=archive, urls_per_bucket=10) == 1
    buckets, before = archive_store.live_buckets(spark, scratch)
    assert buckets == 20
    # One newer page, one new URL, and one older page that changes nothing.
    changes = [(urls[7], 50, b"newer"), ("http://h.example/new", 50, b"new"), (urls[8], -50, b"older")]
    crawl = extract_html(frame(spark, [record("g", i, message(text), uri=url, at=after(at)) for i, (url, at, text) in enumerate(changes)]))
    # A merge that failed before its end leaves a folder without a marker.
    os.makedirs(f"{scratch}/v=00000002/of=20/bucket=0")
    assert archive_store.merge_pages(spark, scratch, crawl) == 3
    _, now = archive_store.live_buckets(spark, scratch)
    assert 1 <= sum(before.get(bucket) != folder for bucket, folder in now.items()) <= 2
    want = sorted(map(tuple, merge_into_archive(archive, crawl).collect()))
    assert sorted(map(tuple, archive_store.read_archive(spark, scratch).collect())) == want
    assert archive_store.merge_pages(spark, scratch, crawl) == 3


def test_pages_of_one_time_and_key_are_told_apart_by_their_html(spark, scratch):
    def rows(html):
        return spark.createDataFrame([("http://h.example/", "k", after(0), html)], archive_store.ARCHIVE_SCHEMA)

    assert [archive_store.merge_rows(spark, scratch, rows(html)) for html in ("b", "a", "c", "b")] == [1, 1, 2, 2]
    assert [r.html for r in archive_store.read_archive(spark, scratch).collect()] == ["c"]
