"""Exact nearest vectors by inner product, with pivot-table elimination.

Every vector keeps its distances to a table of pivots.  By the triangle
inequality, the largest difference between a query's and a candidate's
distances to the same pivot bounds their distance from below, and with the
norms it bounds their inner product from above.  A query takes its candidates
in the order of that bound and stops, exactly, when no bound reaches its
worst kept score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
# Pivots are picked from at most this many vectors.
PIVOT_SAMPLE = 2000
# Vectors per block: a few MB, whatever the table's size.
BLOCK_ROWS = 16384
FIRST_LOOK = 64

HITS = "query_id bigint, vec_id bigint, score bigint"


def scaled_components(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, as longs; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, values in zip(out, vectors, strict=True):
        row[: len(values)] = values
    return out


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other, picked from a bounded sample of ``vector``."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).select("vector").limit(PIVOT_SAMPLE).toPandas()["vector"]
    if not len(sample):
        return np.zeros((0, 0))
    points = _matrix(sample, max(map(len, sample)))
    chosen = [0]
    nearest = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(points.shape[1], pivots.shape[1])
    points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
    pivots = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1])))
    return np.stack([np.linalg.norm(points - p, axis=1) for p in pivots], axis=1)


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for every query of another.

    Both frames hold ``vec_id``, ``vector`` and ``to_pivots``.  Candidates
    with the query's own id are left out; ties go to the smaller id.
    """
    if not len(queries) or not len(candidates):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(max(map(len, queries["vector"])), max(map(len, candidates["vector"])))
    q, c = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
    q_table, c_table = np.stack(queries["to_pivots"]), np.ascontiguousarray(np.stack(candidates["to_pivots"]).T)
    q_norm, c_norm = (q**2).sum(axis=1), (c**2).sum(axis=1)
    # Doubles hold these sums exactly up to 2^53; larger ones are added as integers.
    exact = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * width < 2**53
    if not exact:
        q, c = q.astype(np.int64), c.astype(np.int64)
    ids = candidates["vec_id"].to_numpy(np.int64)
    found = []
    for i, query_id in enumerate(queries["vec_id"].to_numpy(np.int64)):
        apart = np.zeros(len(ids))
        for mine, theirs in zip(q_table[i], c_table, strict=True):
            np.maximum(apart, np.abs(theirs - mine), out=apart)
        bound = (q_norm[i] + c_norm - apart**2) / 2
        bound += 1 + 1e-9 * (q_norm[i] + c_norm)  # what rounding may have taken
        bound[ids == query_id] = -np.inf
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        floor, look = -np.inf, FIRST_LOOK
        while True:
            open_rows = np.flatnonzero((bound >= floor) & (bound > -np.inf))
            if not len(open_rows):
                break
            if len(open_rows) > look:
                open_rows = open_rows[np.argpartition(-bound[open_rows], look - 1)[:look]]
            scores = (c[open_rows] @ q[i]).astype(np.int64)
            bound[open_rows] = -np.inf
            best_ids, best = np.concatenate([best_ids, ids[open_rows]]), np.concatenate([best, scores])
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            floor = best[-1] if len(best) == k else -np.inf
            look *= 4
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found, ignore_index=True)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all candidates.

    Both frames hold ``vec_id`` (long) and ``vector`` (array of long).  Rows
    with a null id or vector take no part; a shorter vector counts as padded
    with zeros; repeated candidates count each time, and repeated rows of one
    query give one list.  Returns ``query_id, rank, vec_id, score``; an empty
    side gives no rows.

    Queries and candidates meet in blocks of bounded size, each pair of blocks
    in a group of its own, so no task and no broadcast grows with the tables.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    candidates = candidates.where(usable).select("vec_id", "vector")
    pivots = choose_pivots(candidates)

    @F.pandas_udf("array<double>")
    def to_pivots(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list(_distances(_matrix(vectors, max(map(len, vectors))), pivots)))

    def blocks(df: DataFrame) -> int:
        return max(1, -(-df.count() // BLOCK_ROWS))

    n_queries, n_candidates = blocks(queries), blocks(candidates)

    def placed(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        spread = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.withColumn("to_pivots", to_pivots("vector")).select(
            spread.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other), "vec_id", "vector", "to_pivots"
        )

    left = placed(queries, "q", n_queries, "c", n_candidates).groupBy("q", "c")
    right = placed(candidates, "c", n_candidates, "q", n_queries).groupBy("q", "c")
    hits = left.cogroup(right).applyInPandas(lambda a, b: search_block(a, b, k), HITS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
