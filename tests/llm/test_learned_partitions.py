"""The vector search in learned partitions against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import learned_partitions as lp

VECTORS = "vec_id bigint, embedding array<float>, part string"


def brute_force(ids, vectors, query_ids, k):
    out = {}
    for q in query_ids:
        score = (vectors * vectors[ids.index(q)]).sum(axis=1)
        others = [i for i in range(len(ids)) if ids[i] != q]
        out[q] = sorted(others, key=lambda i: (-score[i], ids[i]))[:k]
        out[q] = [ids[i] for i in out[q]]
    return out


def search(spark, rows, k=20, **settings):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    vectors = table.select("vec_id", lp.usable_vector(F.col("embedding")).alias("vector")).where("vector is not null")
    model = lp.fit_partitions(vectors, k, **settings)
    found = lp.nearest_in_partitions(vectors.where("vec_id % 20 = 0"), lp.index_vectors(vectors, model), model, k).collect()
    lists = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(row.query_id, []).append(row.vec_id)
    return model, lists


def test_small_tables_are_searched_whole(spark):
    """Ties, copies, unusable vectors and a query row that comes twice."""
    points = np.random.default_rng(1).integers(-2, 3, (60, 3)).astype(float)
    points[points.any(axis=1) == 0] = 1
    rows = list(enumerate(points.tolist()))
    odd = [(200, None), (220, [0.0, 0.0, 0.0]), (240, [1.0, None, 0.0]), (260, [float("nan"), 1.0, 1.0]), (280, [float("inf"), 1.0, 1.0])]
    _, found = search(spark, rows + odd)
    assert found == brute_force(list(range(60)), points, [0, 20, 40], 20)
    _, few = search(spark, rows[:5] + [rows[0]])
    assert few == {0: brute_force(list(range(5)), points[:5], [0], 20)[0]}
    assert search(spark, [])[1] == {}


@pytest.mark.parametrize("lengths", [(1, 1), (0.5, 3)])
def test_parts_of_clustered_vectors_give_the_nearest(spark, monkeypatch, lengths):
    """A third of the vectors are copies of one; few parts are probed and recall stays high."""
    monkeypatch.setattr(lp, "SEARCHED_WHOLE", 1000)
    monkeypatch.setattr(lp, "PARTS", 16)
    monkeypatch.setattr(lp, "BLOCK_VECTORS", 200)
    random = np.random.default_rng(2)
    points = np.repeat(random.normal(size=(16, 12)), 100, axis=0) + random.normal(size=(1600, 12)) * 0.4
    points *= random.uniform(*lengths, (1600, 1)) / np.linalg.norm(points, axis=1, keepdims=True)
    points = np.concatenate([points, np.repeat(points[:1], 800, axis=0)]).astype(np.float32).astype(float)
    ids = list(range(len(points)))
    model, found = search(spark, list(zip(ids, points.tolist(), strict=True)), training_vectors=1000)
    want = brute_force(ids, points, ids[::20], 20)
    recall = np.mean([len(set(want[q]) & set(found[q])) / 20 for q in want])
    assert recall >= 0.9
    assert 1 <= model.probes < model.weights.shape[1]


def test_balanced_parts_have_equal_sizes():
    points = np.random.default_rng(3).normal(size=(640, 5))
    graph = lp.neighbour_graph(points, 5)
    apart = ((points[:, None] - points) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    assert (np.sort(graph, axis=1) == np.sort(np.argsort(apart, axis=1)[:, :5], axis=1)).all()
    part = lp.balanced_parts(graph, points, 3)
    assert np.bincount(part).tolist() == [80] * 8
    random = np.random.default_rng(4).permutation(part)
    assert (part[graph] != part[:, None]).mean() < 0.7 * (random[graph] != random[:, None]).mean()
