"""Decoding, stamps and commands that must not depend on the session or the data's shape."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.charset import decode_payload
from crawlframe.functions.dates import SORTABLE_STAMP_PATTERN, date_stamp
from crawlframe.main import parser
from crawlframe.operators.extract import extract_html
from crawlframe.operators.pages import revisit_resolution
from crawlframe.plans import streams

from archives import http_response


def test_ill_formed_utf8_gives_one_replacement_per_maximal_part(spark):
    pick = random.Random(5)
    pieces = [b"\xed\xa0\x80", b"\xed", b"\xc3\xa9", b"\xe2\x82", b"\xf0\x9f", b"\x80", b"a", b"\xff", b"\xed\x9f\xbf", b"\xf4\x90", b"\xc0\xaf"]
    rows = [(bytearray(b"".join(pick.choices(pieces, k=6))),) for _ in range(1500)]
    df = spark.createDataFrame(rows, "payload binary").select("payload", decode_payload(F.col("payload"), F.lit("UTF-8")).alias("text"))
    for row in df.collect():
        whole = re.sub(rb"\xed[\xa0-\xbf][\x80-\xbf]?", b"\xff", bytes(row.payload))  # encoded surrogates count as one part
        assert row.text == whole.decode("utf-8", "replace"), bytes(row.payload)


def test_stamps_ignore_the_session_time_zone(spark):
    at = dt.datetime(2016, 3, 13, 2, 30, 5, tzinfo=dt.timezone.utc)  # an hour that New York skipped
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(at,)], "at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(date_stamp(F.col("at")).alias("a"), date_stamp(F.col("at"), SORTABLE_STAMP_PATTERN).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("20163013023005", "20160313023005")


def test_arrivals_are_read_from_a_table_stored_as_a_folder(spark, scratch):
    t = dt.datetime(2016, 11, 1, tzinfo=dt.timezone.utc)
    rows = [("a.warc", t, t), ("b.warc._COPYING_", t, t), ("old.warc", dt.datetime(2016, 9, 1, tzinfo=dt.timezone.utc), t)]
    files = spark.createDataFrame(rows, "file_name string, modified_at timestamp, arrived_at timestamp")
    files.repartition(3).write.parquet(os.path.join(scratch, "crawl_files.parquet"))
    names = lambda df: sorted(r.file_name for r in df.collect())
    assert names(streams.stream_skip_in_flight(spark, scratch)) == ["a.warc", "old.warc"]
    assert names(streams.stream_new_files_only(spark, scratch)) == ["a.warc", "b.warc._COPYING_"]
    assert names(streams.stream_late_file_horizon(spark, scratch)) == ["a.warc", "b.warc._COPYING_"]


def stored(spark, rows):
    schema = (
        "source_file string, record_index bigint, record_id string, warc_type string, refers_to string, "
        "target_uri string, block_type string, block binary, content_length bigint"
    )
    return spark.createDataFrame(
        [(f, i, rid, kind, ref, "http://example.com/a", "application/http", bytearray(b), len(b)) for f, i, rid, kind, ref, b in rows], schema
    )


def test_revisits_take_the_page_they_refer_to(spark):
    page = http_response(b"<p>one</p>")
    rows = [
        ("f", 0, "r0", "response", None, page),
        ("g", 0, "r0", "response", None, http_response(b"<p>copy in a later file</p>")),
        ("f", 1, "v1", "revisit", "r0", http_response(b"")),
        ("f", 2, "v2", "revisit", "missing", http_response(b"")),
        ("f", 3, "v3", "revisit", None, http_response(b"")),
    ]
    got = {r.record_index: (r.resolved, r.html) for r in revisit_resolution(extract_html(stored(spark, rows))).collect()}
    assert got == {1: (True, "<p>one</p>"), 2: (False, None), 3: (False, None)}


def test_commands():
    batch = parser().parse_args(["batch", "in", "out", "--format", "text"])
    assert (batch.job, batch.input, batch.output, batch.format) == ("batch", "in", "out", "text")
    stream = parser().parse_args(["stream", "in", "out", "--checkpoint", "c", "--once"])
    assert (stream.job, stream.checkpoint, stream.once, stream.trigger) == ("stream", "c", True, "10 seconds")


@pytest.mark.parametrize("arguments", [[], ["batch"], ["stream", "in"]])
def test_a_job_without_its_folders_prints_its_usage(capsys, arguments):
    with pytest.raises(SystemExit) as stop:
        parser().parse_args(arguments)
    assert stop.value.code == 1 and "usage: crawlframe" in capsys.readouterr().err
