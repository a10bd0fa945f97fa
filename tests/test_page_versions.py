"""The page history against a plain walk over made-up captures."""

import datetime as dt
import os
import random
from itertools import groupby

from crawlframe.sinks.page_history import add_captures, read_history

from test_audits import UTC

SCHEMA = "url string, captured_at timestamp, html string"
START = dt.datetime(2016, 10, 30, 23, tzinfo=UTC)


def plain_versions(captures):
    """The same history in plain Python: sort, then cut into runs."""
    rows = []
    by_url = sorted(set(captures), key=lambda c: (c[0], c[1] is not None, c[1] or START, c[2]))
    for url, found in groupby(by_url, key=lambda c: c[0]):
        runs = [list(run) for _, run in groupby(found, key=lambda c: c[2])]
        starts = [run[0][1] for run in runs] + [None]
        rows += [(url, i + 1, starts[i], starts[i + 1], len(run), run[0][2]) for i, run in enumerate(runs)]
    return rows


def made_up(seed, count=250):
    pick = random.Random(seed)
    hours = [None, 0, 1, 2, 30, 31, 900]
    moments = {h: None if h is None else START + dt.timedelta(hours=h) for h in hours}
    return [(f"u{pick.randrange(9)}", moments[pick.choice(hours)], pick.choice(["", "a", "b", "é"])) for _ in range(count)]


def history(spark, root):
    rows = read_history(spark, root).collect()
    aware = [(r.url, r.version, *(t and t.astimezone(UTC) for t in (r.valid_from, r.valid_to)), r.captures, r.html) for r in rows]
    return sorted(aware, key=lambda r: r[:2])


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.startswith("part-")}


def test_history_equals_a_plain_walk_in_any_order(spark, scratch):
    first, second = made_up(1, 30), made_up(2, 60)
    want = plain_versions(first + second)
    for name, crawls in {"ab": (first, second), "ba": (second, first)}.items():
        for crawl in crawls:
            add_captures(spark, f"{scratch}/{name}", spark.createDataFrame(crawl, SCHEMA))
        assert history(spark, f"{scratch}/{name}") == want


def test_known_captures_write_nothing_and_new_ones_only_add_files(spark, scratch):
    root, crawl = f"{scratch}/history", made_up(3)
    assert add_captures(spark, root, spark.createDataFrame(crawl, SCHEMA)) == len(set(crawl))
    before = files(root)
    assert add_captures(spark, root, spark.createDataFrame(crawl, SCHEMA)) == 0
    assert files(root) == before
    late = ("u1", START + dt.timedelta(days=60), "a")
    assert add_captures(spark, root, spark.createDataFrame([*crawl, late], SCHEMA)) == 1
    assert before < files(root) and len(files(root) - before) <= 2
    assert history(spark, root) == plain_versions([*crawl, late])


def test_a_run_that_failed_before_its_captures_is_completed(spark, scratch):
    root, crawl = f"{scratch}/half", made_up(4, 20)
    add_captures(spark, f"{scratch}/whole", spark.createDataFrame(crawl, SCHEMA))
    # As if the first run had ended after storing the HTML.
    spark.read.parquet(f"{scratch}/whole/pages").write.parquet(f"{root}/pages")
    add_captures(spark, root, spark.createDataFrame(crawl, SCHEMA))
    assert history(spark, root) == plain_versions(crawl)


def test_empty_crawls_and_missing_values(spark, scratch):
    rows = [(None, START, "x"), ("u", START, None)]
    assert add_captures(spark, f"{scratch}/none", spark.createDataFrame(rows, SCHEMA)) == 0
    assert history(spark, f"{scratch}/none") == []
