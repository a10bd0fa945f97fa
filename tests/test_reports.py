"""Reports against brute-force Python over the collected per-record extraction."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from crawlframe.operators.extract import extract_html
from crawlframe.plans import reports
from crawlframe.plans.tables import warc_records

SCALES = ["sf0.01", "odd"]

COLUMNS = [
    "source_file", "record_index", "record_id", "warc_type", "warc_date", "target_uri",
    "reject_reason", "key", "html", "host", "fetched_at", "content_type", "status",
    "html_type", "declared_charset", "decodable", "has_http", "read_error", "charset",
]


@pytest.fixture(scope="module")
def positions(spark, data_dir):
    """Per scale: one dict per record position, from the wide extraction frame."""
    out = {}
    for scale in SCALES:
        rows = extract_html(warc_records(spark, os.path.join(data_dir, scale))).select(*COLUMNS).collect()
        seen = {}
        for row in rows:
            seen.setdefault((row.source_file, row.record_index), row.asDict())
        out[scale] = list(seen.values())
    return out


def kept(rows):
    return [r for r in rows if r["reject_reason"] is None]


def host_of(r):
    return r["host"].lower() if r["host"] is not None else None


def as_counter(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_reject_reason_counts(spark, data_dir, positions, scale):
    want = Counter()
    for r in positions[scale]:
        want[(r["source_file"], r["reject_reason"] or "kept")] += 1
    got = {(a, b): c for a, b, c in reports.reject_reason_counts(spark, os.path.join(data_dir, scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_pages_per_host_and_top_hosts(spark, data_dir, positions, scale):
    groups = defaultdict(lambda: [0, set(), 0])
    for r in kept(positions[scale]):
        g = groups[host_of(r)]
        g[0] += 1
        g[1].add(r["target_uri"])
        g[2] += len(r["html"])
    want = {h: (p, len(u), c) for h, (p, u, c) in groups.items()}
    got = {h: (p, u, c) for h, p, u, c in reports.pages_per_host(spark, os.path.join(data_dir, scale)).collect()}
    assert got == want
    ranked = sorted(((h, v) for h, v in want.items() if h is not None), key=lambda x: (-x[1][2], -x[1][0], x[0]))[:20]
    top = reports.top_hosts_by_bytes(spark, os.path.join(data_dir, scale)).orderBy("rank").collect()
    assert [(r.rank, r.host, r.pages, r.html_chars) for r in top] == [
        (i + 1, h, v[0], v[2]) for i, (h, v) in enumerate(ranked)
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_largest_pages(spark, data_dir, positions, scale):
    ordered = sorted(kept(positions[scale]), key=lambda r: (-len(r["html"]), r["key"], r["source_file"], r["record_index"]))[:100]
    got = reports.largest_pages(spark, os.path.join(data_dir, scale)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [
        (i + 1, r["source_file"], r["record_index"], r["key"], len(r["html"])) for i, r in enumerate(ordered)
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_page_key_collisions(spark, data_dir, positions, scale):
    groups = defaultdict(list)
    for r in kept(positions[scale]):
        groups[r["key"]].append(r)
    want = {
        k: (len(v), len({r["target_uri"] for r in v}),
            len({r["fetched_at"] for r in v if r["fetched_at"] is not None}),
            len({r["record_id"] for r in v}))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {k: (p, u, i, n) for k, p, u, i, n in reports.page_key_collisions(spark, os.path.join(data_dir, scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_latest_page_per_url(spark, data_dir, positions, scale):
    best = {}
    for r in kept(positions[scale]):
        if r["warc_type"] != "response":
            continue
        cand = (r["warc_date"], r["key"], r["html"])
        if r["target_uri"] not in best or cand > best[r["target_uri"]]:
            best[r["target_uri"]] = cand
    got = {r.target_uri: (r.warc_date, r.key, r.html) for r in reports.latest_page_per_url(spark, os.path.join(data_dir, scale)).collect()}
    assert got == best


@pytest.mark.parametrize("scale", SCALES)
def test_daily_fetch_counts(spark, data_dir, positions, scale):
    groups = defaultdict(lambda: [0, set()])
    for r in kept(positions[scale]):
        ts = r["fetched_at"]
        day = ts.astimezone(dt.timezone.utc).date() if ts is not None and ts.tzinfo else (ts.date() if ts else None)
        groups[day][0] += 1
        groups[day][1].add(r["target_uri"])
    want = {d: (p, len(u)) for d, (p, u) in groups.items()}
    got = {d: (p, u) for d, p, u in reports.daily_fetch_counts(spark, os.path.join(data_dir, scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_census_laws(spark, data_dir, positions, scale):
    folder = os.path.join(data_dir, scale)
    status = reports.http_status_census(spark, folder).collect()
    assert all(r.kept <= r.html <= r.records for r in status)
    usage = reports.charset_usage(spark, folder).collect()
    assert all(r.pages + r.failed == r.records for r in usage)
    want = Counter(r["declared_charset"] for r in positions[scale] if r["decodable"])
    assert {r.charset: r.records for r in usage} == dict(want)
    census = {r.content_type: (r.records, r.kept) for r in reports.content_type_census(spark, folder).collect()}
    want_census = defaultdict(lambda: [0, 0])
    for r in positions[scale]:
        if r["has_http"]:
            want_census[r["content_type"]][0] += 1
            want_census[r["content_type"]][1] += r["reject_reason"] is None
    assert census == {k: tuple(v) for k, v in want_census.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_reports_within_bounds(spark, data_dir, positions, scale):
    folder = os.path.join(data_dir, scale)
    pages = kept(positions[scale])
    uris = defaultdict(set)
    sizes = defaultdict(list)
    for r in pages:
        uris[host_of(r)].add(r["target_uri"])
        sizes[host_of(r)].append(len(r["html"]))
    for row in reports.approx_distinct_urls_per_host(spark, folder).collect():
        exact = len(uris[row.host])
        assert abs(row.urls_estimate - exact) <= (1 if exact < 20 else 0.05 * exact)
    for row in reports.approx_page_size_quantiles(spark, folder).collect():
        values = sorted(sizes[row.host])
        n = len(values)
        assert row.pages == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert any(abs(r - target) <= max(1, math.floor(0.01 * n)) for r in ranks)
    counts = Counter(host_of(r) for r in pages if r["host"] is not None)
    total = sum(counts.values())
    heavy = {r.host: r.pages_estimate for r in reports.approx_heavy_hosts(spark, folder).collect()}
    for host, n in counts.items():
        if n >= 0.01 * total:
            assert host in heavy and abs(heavy[host] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert host not in heavy


@pytest.mark.parametrize("scale", SCALES)
def test_archive_file_report_laws(spark, data_dir, positions, scale):
    folder = os.path.join(data_dir, scale)
    rows = {r.file_name: r for r in reports.archive_file_report(spark, folder).collect()}
    per_file = Counter(r["source_file"] for r in positions[scale])
    pages = Counter(r["source_file"] for r in kept(positions[scale]))
    for name, row in rows.items():
        assert row.records == per_file.get(name, 0)
        assert row.pages == pages.get(name, 0)
