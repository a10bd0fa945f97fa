"""Compacted page folders and backfilled archives (all pages are made up)."""

import os

import pytest
from pyspark.sql import functions as F

from archives import http_response, record, write
from crawlframe.plans.jobs import backfill_job, read_backfill
from crawlframe.sources.warc import list_archives


def keys(df):
    return sorted(r.key for r in df.collect())


def test_backfill_adds_only_what_is_missing(spark, scratch):
    os.mkdir(f"{scratch}/in")

    def page(number, text=b"<p>x</p>"):
        return record(f"http://example.com/{number}", http_response(text), record_id=f"<urn:{number}>")

    write(f"{scratch}/in", "b.warc", [page(1), page(2), page(2, b"<p>later</p>"), page(3)])
    write(f"{scratch}/in", "a.warc", [page(3, b"<p>first</p>"), page(3)])
    files = list_archives(spark, f"{scratch}/in")
    delivered = spark.createDataFrame([("<urn:1>",)], "record_id string")
    out = f"{scratch}/out"
    assert backfill_job(spark, files.where(F.col("path").endswith("b.warc")).limit(0), delivered, out) is None
    assert backfill_job(spark, files, delivered, out) is not None
    want = [("<urn:2>", "b.warc", 1, "<p>x</p>"), ("<urn:3>", "a.warc", 0, "<p>first</p>")]
    rows = read_backfill(spark, out).drop("key")
    assert sorted(map(tuple, rows.collect())) == want
    assert backfill_job(spark, files, delivered, out) is None
    write(f"{scratch}/in", "c.warc", [page(4), page(1)])
    assert backfill_job(spark, list_archives(spark, f"{scratch}/in"), delivered, out) is not None
    assert read_backfill(spark, out).count() == 3
