"""Streaming admission and the streaming extraction job on made-up arrivals."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crawlframe.sinks.pages import read_text
from crawlframe.streaming.admission import file_outcome, remembered_since, utc

from archives import http_response, record, write

UTC = dt.timezone.utc
SINCE = dt.datetime(2016, 10, 1, tzinfo=UTC)


def test_admission_outcomes(spark):
    t = dt.datetime(2016, 11, 1, 12, 0, tzinfo=UTC)
    rows = [
        ("a.warc.gz._COPYING_", t, t),
        ("bCOPYINGb.warc", t, t),
        ("c-copying.warc", t, t),
        ("old.warc", dt.datetime(2016, 9, 30, tzinfo=UTC), t),
        ("late.warc", t, t + dt.timedelta(seconds=601)),
        ("edge.warc", t, t + dt.timedelta(seconds=600)),
        ("since.warc", SINCE, SINCE),
        ("future.warc", t + dt.timedelta(hours=1), t),
    ]
    df = spark.createDataFrame(rows, "file_name string, modified_at timestamp, arrived_at timestamp")
    got = dict(
        df.select("file_name", file_outcome(F.col("file_name"), F.col("modified_at"), F.col("arrived_at"), SINCE)).collect()
    )
    assert got == {
        "a.warc.gz._COPYING_": "in_flight", "bCOPYINGb.warc": "in_flight", "c-copying.warc": "read",
        "old.warc": "before_since", "late.warc": "too_late", "edge.warc": "read",
        "since.warc": "read", "future.warc": "read",
    }


def test_since_is_kept_beside_the_checkpoint(spark, scratch):
    ckpt = os.path.join(scratch, "ckpt")
    first = remembered_since(spark, ckpt, "2016-10-01T00:00:00Z")
    again = remembered_since(spark, ckpt, "2020-01-01T00:00:00Z")
    assert first == again == utc("2016-10-01T00:00:00Z")


def recorded(spark, arrivals):
    return spark.createDataFrame(list(arrivals.items()), "file_name string, arrived_at timestamp")


def archive(i: int, html: bool = True) -> bytes:
    content_type = "text/html" if html else "image/png"
    return record(f"http://example.com/p{i}", http_response(f"<p>page {i}</p>".encode(), content_type),
                  record_id=f"<urn:uuid:00000000-0000-0000-0000-{i:012d}>")


def arrive(folder, staging, name, records, modified_at):
    path = write(staging, name, records)
    target = os.path.join(folder, name)
    os.replace(path, target)
    os.utime(target, (modified_at.timestamp(), modified_at.timestamp()))


def folders(scratch, *names):
    made = [os.path.join(scratch, n) for n in names]
    for folder in made:
        os.makedirs(folder)
    return made


def backdate_listings(scratch, minutes):
    """Make the job believe that it last listed the folder some minutes ago."""
    notes = os.path.join(scratch, "ckpt.listings")
    for name in os.listdir(notes):
        if not name.startswith("."):
            with open(os.path.join(notes, name), "w") as note:
                note.write((dt.datetime.now(UTC) - dt.timedelta(minutes=minutes)).isoformat())
            crc = os.path.join(notes, f".{name}.crc")
            if os.path.exists(crc):
                os.remove(crc)
