"""Record offsets, the capture index, and reading single records (all archives are made up)."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from archives import http_response, record, sample_records, write
from crawlframe.operators.capture_index import capture_index, surt_key, write_capture_index
from crawlframe.plans.jobs import extract_indexed_urls
from crawlframe.sources import warc
from crawlframe.sources.warc import list_archives, read_records, read_records_at, warc_scan


def pages(count, host="example.com"):
    ids = [f"<urn:uuid:{i:036d}>" for i in range(count)]
    return [record(f"http://{host}/{i}", http_response(b"<p>%d</p>" % i * (1 + i % 7)), record_id=ids[i]) for i in range(count)]


@pytest.mark.parametrize("compression", ["none", "gzip_record", "gzip_whole"])
def test_offsets_lead_to_their_records(scratch, compression):
    path = write(scratch, "a.warc", sample_records() + pages(20), compression)
    rows = list(read_records(path))
    assert [r["record_index"] for r in rows] == list(range(23))
    for row in rows:
        if compression == "gzip_whole":
            assert row["record_offset"] is None
            continue
        alone = next(read_records(path, row["record_offset"]))
        assert alone | {"record_index": row["record_index"]} == row
        with open(path, "rb") as file:
            file.seek(row["record_offset"])
            start = file.read(100)
        assert start.startswith(b"WARC/1.0" if compression == "none" else b"\x1f\x8b")


def test_tasks_share_an_archive(spark, scratch):
    """Reading by ranges of bytes gives what reading whole files gives."""
    os.mkdir(f"{scratch}/in")
    for compression in ("none", "gzip_record", "gzip_whole"):
        write(f"{scratch}/in", f"{compression}.warc", pages(40), compression)
    whole = warc_scan(spark, f"{scratch}/in")
    files = list_archives(spark, f"{scratch}/in").select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"))
    places = whole.select("source_file", "record_index", "record_offset").join(files, "source_file")
    parts = read_records_at(places)
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    some = read_records_at(places.where("record_index % 7 = 3"))
    assert sorted(map(str, some.collect())) == sorted(map(str, whole.where("record_index % 7 = 3").collect()))


def test_a_block_that_fits_no_column_is_passed_over(scratch, monkeypatch):
    monkeypatch.setattr(warc, "LARGEST_BLOCK", 1000)
    large = record("http://example.com/large", http_response(b"x" * 5000))
    for compression in ("none", "gzip_record"):
        rows = list(read_records(write(scratch, f"{compression}.warc", [*pages(1), large, *pages(2)], compression)))
        assert [r["read_error"] for r in rows] == [False, True, False, False]
        assert rows[1]["block"] is None and rows[1]["content_length"] > 5000 and rows[1]["record_offset"] is not None


def test_sort_keys(spark):
    urls = {
        "http://www.Example.ORG/a/b?c=1": "org,example,www)/a/b?c=1", "https://example.org": "org,example)/",
        "http://user@example.org:8080/?#top": "org,example)/", "http://10.0.0.1/x": "10.0.0.1)/x",
        "http://[2001:db8::1]/": "[2001:db8::1])/", "dns:example.org": "dns:example.org",
    }
    found = spark.createDataFrame([(u,) for u in urls], "u string").select("u", surt_key(F.col("u"))).collect()
    assert dict(map(tuple, found)) == urls


def test_wanted_urls_are_read_by_the_index(spark, scratch):
    os.mkdir(f"{scratch}/in")
    write(f"{scratch}/in", "a.warc.gz", pages(30), "gzip_record")
    write(f"{scratch}/in", "b.warc.gz", pages(5, "other.example"), "gzip_whole")
    revisit = record("http://example.com/3", b"HTTP/1.1 200 OK\r\n\r\n", warc_type="revisit")
    with open(f"{scratch}/in/a.warc.gz", "ab") as file:
        file.write(gzip.compress(revisit))
    write_capture_index(capture_index(warc_scan(spark, f"{scratch}/in")), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    keys = [tuple(r) for r in index.select("urlkey", "timestamp").collect()]
    assert len(keys) == 36 and keys == sorted(keys)
    assert index.where("mime = 'warc/revisit'").count() == 1
    assert index.where("offset is null").select("source_file").distinct().collect() == [("b.warc.gz",)]
    urls = spark.createDataFrame([("https://EXAMPLE.com/3",), ("http://example.com:80/3",), ("http://other.example/4",), ("http://gone.example/",), (None,)], "url string")
    extracted = extract_indexed_urls(spark, f"{scratch}/in", index, urls)
    found = extracted.select("url", "html").collect()
    assert sorted(map(tuple, found)) == [("http://example.com/3", "<p>3</p>" * 4), ("http://other.example/4", "<p>4</p>" * 5)]
    # The join that gives pages their index rows comes first in the plan; pages must not pass through one process.
    joins = [line for line in extracted._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]
