"""Column functions against worked examples of the page-key rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlframe.functions import charset as cs
from crawlframe.functions import dates, text, url

UTC = dt.timezone.utc


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


URL_KEYS = [
    ("http://example.com/a/b?x=1&y=2#f", "http::example.com::/a/b::x=1&y=2"),
    ("https://example.com", "https::example.com::::null"),
    ("http://example.com/p?", "http::example.com::/p::"),
    ("http://example.com/p#f?x", "http::example.com::/p::null"),
    ("HTTP://User:pw@Example.COM:8080/A%20b", "http::Example.COM::/A%20b::null"),
    ("http://my_host.example.com/p", "http::my_host.example.com::/p::null"),
    ("http://[2001:db8::1]:80/p", "http::[2001:db8::1]::/p::null"),
    ("foo://example.com/p", "foo://example.com/p"),
    ("http://exämple.test/ä?q=a|b", "http::exämple.test::/ä::q=a|b"),
    ("http:/one-slash.example/p", "http:/one-slash.example/p"),
    ("http://example.com/p\n", "http::example.com::/p\n::null"),
]


@pytest.mark.parametrize("uri,key", URL_KEYS)
def test_url_key(spark, uri, key):
    got = one_column(spark, [uri]).select(url.url_key(F.col("v"))).first()[0]
    assert got == key


def test_url_parts_query_null_vs_empty(spark):
    rows = one_column(spark, ["http://a.example/p?", "http://a.example/p"]).select(
        url.url_parts(F.col("v")).alias("p")
    ).collect()
    assert rows[0].p.query == "" and rows[1].p.query is None


@pytest.mark.parametrize(
    "uri,ok",
    [
        ("http://x.example/a", True),
        (" http://x.example/a", False),
        ("http://x.example/a b", False),
        ("dns:x.example", True),
        ("urn:uuid:1", True),
        ("http:/x", True),
        ("http://exämple.test/", True),
        ("http://x.example/\n", False),
        (None, False),
        ("no-scheme", False),
    ],
)
def test_well_formed_uri(spark, uri, ok):
    got = one_column(spark, [uri]).select(url.uri_is_well_formed(F.col("v"))).first()[0]
    assert got is ok


DATES = [
    ("Tue, 15 Nov 2016 14:07:09 GMT", "20160715020709", "20161115140709"),
    ("Sat, 15 Oct 2016 02:07:09 GMT", "20160715020709", "20161015020709"),
    ("Sun, 6 Nov 2016 00:30:00 GMT", "20163006123000", "20161106003000"),
    ("Tue, 15 Nov 2016 14:07:09 +0200", "20160715120709", "20161115120709"),
    ("Fri, 15 Jul 2016 14:07:09 EST", "20160715070709", "20160715190709"),
    ("Thu, 31 Nov 2016 14:07:09 GMT", "20160701020709", "20161201140709"),
    ("Tuesday, 15 November 2016 14:07:09 GMT junk", "20160715020709", "20161115140709"),
    ("tue, 15 nov 2016 14:07:09 gmt", "20160715020709", "20161115140709"),
    ("Fri, 23 Sep 2016 21:19:46 EET", None, "20160923191946"),
    ("Sunday, 06-Nov-94 08:49:37 GMT", None, None),
    ("Sun Nov  6 08:49:37 1994", None, None),
    ("Sun, 06 Nov 94 08:49:37 GMT", None, None),
    ("garbage", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("header,stamp,sortable", DATES)
def test_date_stamps(spark, header, stamp, sortable):
    ts = dates.http_date_parse(F.col("v"))
    row = one_column(spark, [header]).select(
        dates.date_stamp(ts).alias("stamp"),
        dates.date_stamp(ts, dates.SORTABLE_STAMP_PATTERN).alias("sortable"),
    ).first()
    if stamp is not None:
        assert row.stamp == stamp
    assert row.sortable == sortable


@pytest.mark.parametrize(
    "header,sortable",
    [
        ("Tue, 15 Nov 2016 14:07:09 GMT", "20161115140709"),
        # Both instants fall in the hour New York clocks repeat on 6 Nov 2016.
        ("Sun, 06 Nov 2016 05:30:00 GMT", "20161106053000"),
        ("Sun, 06 Nov 2016 06:30:00 GMT", "20161106063000"),
        ("Sun, 13 Mar 2016 07:30:00 GMT", "20160313073000"),
    ],
)
def test_stamp_ignores_session_time_zone(spark, header, sortable):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(spark, [header]).select(
            dates.date_stamp(dates.http_date_parse(F.col("v")), dates.SORTABLE_STAMP_PATTERN)
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == sortable


CHARSETS = [
    ("text/html", "UTF-8"),
    ('text/html;charset="ISO-8859-15"', "ISO-8859-15"),
    ("text/html; charset='windows-1257'", "windows-1257"),
    ("text/html; charset:latin1", "latin1"),
    ("text/html; Charset=latin1", "UTF-8"),
    ("text/html; charset=utf-8; charset=latin1", "latin1"),
    ("text/html; charset=latin1; charset", "latin1"),
    ("text/html; charset= utf-8", " utf-8"),
    ("text/html; charset=", ""),
    ("text/html; charset=nope", "nope"),
]


@pytest.mark.parametrize("content_type,expected", CHARSETS)
def test_charset_detect(spark, content_type, expected):
    got = one_column(spark, [content_type]).select(cs.charset_detect(F.col("v"))).first()[0]
    assert got == expected


DECODES = [
    ("UTF-8", b"\xc3\xb5", "õ"),
    ("UTF-8", b"a\xf5b", "a�b"),
    ("UTF-8", b"\xef\xbb\xbfa", "﻿a"),
    ("ISO-8859-15", b"\xa4", "€"),
    ("windows-1257", b"\xf0", "š"),
    ("latin1", b"\xf5", "õ"),
    ("utf8", b"\xc3\xb5", "õ"),
    ("windows-1252", b"\x81", "�"),
    (" utf-8", b"x", None),
    ("", b"x", None),
    ("nope", b"x", None),
    ("UTF-8", b"", ""),
    # Ill-formed UTF-8: one U+FFFD per maximal ill-formed sequence...
    ("UTF-8", b"\xe2\x82A", "\ufffdA"),
    ("UTF-8", b"\xc0\xaf", "\ufffd\ufffd"),
    ("UTF-8", b"\xf4\x90\x80\x80", "\ufffd" * 4),
    # ...and one for an encoded surrogate as a whole.
    ("UTF-8", b"\xed\xa0\x80", "\ufffd"),
    ("UTF-8", b"\xed\xa0A", "\ufffdA"),
]


@pytest.mark.parametrize("name,payload,expected", DECODES)
def test_decode_payload(spark, name, payload, expected):
    df = spark.createDataFrame([(bytearray(payload), name)], "p binary, c string")
    got = df.select(cs.decode_payload(F.col("p"), F.col("c"))).first()[0]
    assert got == expected


WHITESPACE = [
    ("a\nb", "ab"),
    ("a\r\nb", "a b"),
    ("a\n\nb", "a b"),
    ("a \nb", "a b"),
    ("a\tb", "a b"),
    ("a\rb", "a b"),
    ("\na\n", "a"),
    (" a ", " a "),
    ("a\x0bb", "a\x0bb"),
    ("a\x0b\x0cb", "a b"),
    ("a\xa0\xa0b", "a\xa0\xa0b"),
    ("a b", "a b"),
    ("", ""),
]


@pytest.mark.parametrize("raw,flat", WHITESPACE)
def test_html_single_line(spark, raw, flat):
    got = one_column(spark, [raw]).select(text.html_single_line(F.col("v"))).first()[0]
    assert got == flat
