"""Near-duplicate groups, repeated passages and nearest vectors against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import simhash, substring_dedup, topk
from crawlframe.llm.components import connected_components


def least_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_near_fingerprints_finds_every_close_pair(spark):
    pick = random.Random(3)
    prints = {0, -1}
    for _ in range(40):
        value = pick.getrandbits(64)
        prints.add(value - (1 << 63))
        for distance in (1, 2, 3, 4):
            other = value
            for bit in pick.sample(range(64), distance):
                other ^= 1 << bit
            prints.add(other - (1 << 63))
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    for limit in (1, 3):
        found = {tuple(r) for r in simhash.near_fingerprints(df, limit).collect()}
        assert found == {(a, b) for a in prints for b in prints if a < b and near(a, b) <= limit}


def test_lookups_of_fingerprints_are_not_broadcast(spark):
    """They are many times the size that Spark knows from the stored fingerprints."""
    prints = spark.createDataFrame([(p,) for p in range(5)], "fingerprint bigint")
    plan = simhash.near_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 5), (5, 6), (6, 7), (3, 3), (None, 4)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)} | {5: 5, 6: 5, 7: 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


# Made-up words for texts that share passages.
WORDS = [f"w{i}" for i in range(400)]


def test_near_duplicate_groups(spark, documents):
    pick = random.Random(4)
    base = [pick.choices(WORDS, k=300) for _ in range(6)]
    rows = [(i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(10 + i, " ".join(b[:150] + ["new"] + b[151:])) for i, b in enumerate(base)]
    rows += [(20, None), (21, ""), (22, " \n"), (23, "one"), (24, "ONE"), (25, rows[0][1]), (25, rows[0][1]), (None, rows[1][1])]
    got = simhash.near_duplicate_groups(documents(rows)).collect()
    assert len(got) == len(rows)
    prints = {}
    for row in rows:
        if row[0] is not None:
            prints[row[0]] = simhash.fingerprint(None if row[1] is None else row[1].encode())
    linked = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3
    want = least_reachable(list(prints), linked)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert next(r.component_id for r in got if r.doc_id is None) == want[1]
    assert prints[20] == prints[21] == prints[22] == 0 and prints[23] == prints[24]
    kept = simhash.first_of_each_group(documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(want.values()))


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=3000)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 100)
    assert simhash.fingerprint(text) == whole


def brute_force_cut(rows, size):
    """What windows of earlier documents leave of each text."""
    seen, kept = {}, {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        keep = [True] * len(words)
        for i, window in enumerate(windows):
            if seen.get(window, doc_id) < doc_id:
                keep[i : i + size] = [False] * size
        for window in windows:
            seen.setdefault(window, doc_id)
        kept[doc_id] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    return kept


@pytest.mark.parametrize("crowded", [2000, 3])
def test_repeated_passages(spark, documents, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED_DOCUMENTS", crowded)
    pick = random.Random(8)
    shared = [pick.choices(WORDS, k=k) for k in (12, 13, 14, 40, 90)]
    rows = [(99, None), (98, ""), (97, "a\tb\n c"), (96, "x " * 60), (95, "y " + "x " * 70)]
    for i in range(60):
        words = []
        for _ in range(pick.randint(0, 5)):
            words += pick.choices(WORDS, k=pick.randint(0, 20)) + pick.choice(shared)[pick.randint(0, 3) :]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(words)))
    rows += [(200 + i, rows[10 + i][1]) for i in range(5)]
    docs = documents(rows).withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: r for r in substring_dedup.without_repeated_passages(docs).collect()}
    for doc_id, (total, removed, left) in brute_force_cut(rows, 13).items():
        row = got[doc_id]
        assert (row.n_words, row.n_removed, " ".join((row.kept_text or "").split())) == (total, removed, left), doc_id
    assert got[99].kept_text is None and got[97].kept_text == "a\tb\n c"
    assert substring_dedup.without_repeated_passages(documents([])).count() == 0


def test_suffix_automaton_gives_matching_statistics():
    pick = random.Random(2)
    for _ in range(200):
        texts = ["".join(pick.choices("ab", k=pick.randint(0, 9))) for _ in range(4)]
        automaton = substring_dedup.SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        query = "".join(pick.choices("abc", k=12))
        want = [max(k for k in range(i + 2) if any(query[i + 1 - k : i + 1] in t for t in texts)) for i in range(len(query))]
        assert list(automaton.matches(query)) == want


def test_top_inner_products_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)
    monkeypatch.setattr(topk, "FIRST_LOOK", 4)
    rng = np.random.default_rng(5)
    vectors = [(int(i), [float(x) for x in rng.integers(-3, 4, 8) / 4]) for i in range(250)]
    vectors += [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(400, None), (401, [0.1, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    scaled = table.select("vec_id", topk.scaled_components(F.col("embedding")).alias("vector"))
    got = topk.top_inner_products(scaled.where("vec_id % 50 = 0"), scaled, 7).collect()
    matrix = np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    want = set()
    for (query_id, _), query in zip(vectors, matrix):
        if query_id % 50 == 0:
            scores = sorted((-int(m @ query), i) for (i, _), m in zip(vectors, matrix) if i != query_id)
            want |= {(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert topk.top_inner_products(scaled.limit(0), scaled.limit(0)).count() == 0
