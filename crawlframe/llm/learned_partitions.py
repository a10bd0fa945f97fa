"""Approximate nearest vectors by inner product, in learned partitions.

A bounded sample gives the model.  Its neighbour graph is cut into parts of equal
size with few edges between them, and a small classifier learns which parts the
neighbours of a vector lie in.  Every vector is indexed under its most probable
part; a query goes to as many of its most probable parts as the sample needed for
the wanted recall, and all vectors there are ranked by their exact scores.

Largest inner product is nearest neighbour search once each vector has one more
component that brings it to the length of the longest; queries have 0 there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.common import stored

# Vectors that the model is fitted to, at most.
TRAINING_VECTORS = 10_000
# A table below the first size is searched whole.  Others have ``PARTS`` parts, and more
# once these would outgrow a block, up to what the training vectors can tell apart.
SEARCHED_WHOLE, PARTS, MOST_PARTS = 8192, 32, 512
GRAPH_NEIGHBOURS = 10
# Share of the sample's nearest vectors that the probed parts must hold.
WANTED_RECALL = 0.94
# Vectors of a part that meet in one task: tens of MB at most.
BLOCK_VECTORS, BLOCK_QUERIES = 65_536, 16_384


def usable_vector(vector: Column) -> Column:
    """The vector; null if it is null, zero or holds null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector)


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """List values as rows in double precision, shorter ones filled up with zeros and longer ones cut to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    for row, end, size in zip(out, np.cumsum(sizes), sizes, strict=True):
        row[: min(size, width)] = values[end - size : end][:width]
    return out


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point, in no order."""
    points = points.astype(np.float32)
    norms = (points**2).sum(axis=1)
    out = np.empty((len(points), k), np.int64)
    for begin in range(0, len(points), 1024):
        near = 2 * points[begin : begin + 1024] @ points.T - norms
        rows = np.arange(len(near))
        near[rows, begin + rows] = -np.inf
        out[begin : begin + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, points: np.ndarray, levels: int) -> np.ndarray:
    """``2**levels`` parts of equal size with few edges of the graph between them.

    Each part is halved in turn.  A value that is averaged over the neighbours
    until it varies slowly along the edges puts close groups on one side of its
    median; then pairs of points that both have more neighbours on the other
    side change places.
    """
    part = np.zeros(len(graph), np.int64)
    for _ in range(levels):
        halved = part * 2
        for number in range(part.max() + 1):
            inside = np.flatnonzero(part == number)
            place = np.full(len(graph), -1)
            place[inside] = np.arange(len(inside))
            near = place[graph[inside]]
            known = near >= 0
            degree = np.maximum(known.sum(axis=1), 1)
            # Begin with the direction in which the points vary most.
            centred = points[inside] - points[inside].mean(axis=0)
            value = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            for _ in range(30):
                value = value + (value[near] * known).sum(axis=1) / degree
                value -= value.mean()
                value /= np.abs(value).max() or 1
            side = np.zeros(len(inside), bool)
            side[np.argsort(value, kind="stable")[len(inside) // 2 :]] = True
            for _ in range(10):
                gain = (np.where(side[near] != side[:, None], 1, -1) * known).sum(axis=1)
                here, there = (np.flatnonzero((side == s) & (gain > 0)) for s in (False, True))
                pairs = min(len(here), len(there)) // 2
                if not pairs:
                    break
                moved = np.concatenate([rows[np.argsort(-gain[rows], kind="stable")[:pairs]] for rows in (here, there)])
                side[moved] = ~side[moved]
            halved[inside[side]] += 1
        part = halved
    return part


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class PartitionModel:
    """A linear classifier over the parts; its size does not depend on the data."""

    weights: np.ndarray
    longest: float
    probes: int

    @property
    def width(self) -> int:
        return len(self.weights) - 2

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors, all brought to one length."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))])

    def shares(self, points: np.ndarray) -> np.ndarray:
        """How probable each part is for each point."""
        return _softmax(np.column_stack([points, np.ones(len(points))]) @ self.weights)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The part under which each vector is indexed."""
        return self.shares(self.lengthened(vectors)).argmax(axis=1)

    def query_shares(self, vectors: np.ndarray) -> np.ndarray:
        """How probable the parts are to hold the nearest vectors of each query."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self.shares(np.column_stack([vectors / lengths * self.longest, np.zeros(len(vectors))]))


def _fit_classifier(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a softmax regression, by Adam steps on small batches."""
    inputs = np.column_stack([points, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], target.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    random = np.random.default_rng(0)
    step, steps = 0, 30 * -(-len(points) // 512)
    while step < steps:
        for rows in np.array_split(random.permutation(len(points)), -(-len(points) // 512)):
            step += 1
            slope = inputs[rows].T @ (_softmax(inputs[rows] @ weights) - target[rows]) / len(rows)
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            rate = 0.2 * (1 - step / (steps + 1))
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_partitions(vectors: DataFrame, k: int = 20, training_vectors: int = TRAINING_VECTORS) -> PartitionModel:
    """Learn the parts of ``vector`` from at most ``training_vectors`` rows.

    All rows count for the number of parts and the greatest length.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows, longest, width = vectors.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    parts = min(max(PARTS, rows // BLOCK_VECTORS), MOST_PARTS)
    levels = parts.bit_length() - 1 if rows >= SEARCHED_WHOLE else 0
    model = PartitionModel(np.zeros(((width or 0) + 2, 1)), longest or 0.0, 1)
    if not levels:
        return model
    share = min(1.0, 1.2 * training_vectors / rows)
    picked = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = _matrix(picked.select("vector").limit(training_vectors).toArrow().column("vector"), width)
    points = model.lengthened(sample)
    graph = neighbour_graph(points, GRAPH_NEIGHBOURS)
    part = balanced_parts(graph, points, levels)
    target = np.zeros((len(points), 1 << levels))
    np.add.at(target, (np.arange(len(points))[:, None], part[np.column_stack([np.arange(len(points)), graph])]), 1 / (GRAPH_NEIGHBOURS + 1))
    model = PartitionModel(_fit_classifier(points, target), longest, 1)

    # As many probes as a part of the sample needs to reach its true neighbours.
    asked = sample[:1000]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    homes = model.home(sample)[np.argpartition(-near, k, axis=1)[:, :k]]
    order = np.argsort(np.argsort(-model.query_shares(asked), axis=1), axis=1)
    needed = np.take_along_axis(order, homes, axis=1)
    probes = next(m for m in range(1, (1 << levels) + 1) if (needed < m).mean() >= WANTED_RECALL or m == 1 << levels)
    return PartitionModel(model.weights, longest, probes)


def index_vectors(vectors: DataFrame, model: PartitionModel) -> DataFrame:
    """Every vector with the ``part`` that it is found in, as a written table."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def home(batch: pa.Array) -> pa.Array:
        return pa.array(shared.value.home(_matrix(batch, shared.value.width)), pa.int32())

    return stored(vectors.withColumn("part", home("vector")), "vector-index")


def rank_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of one block for every query; ties go to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        width = max(table.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for table in (queries, candidates))
        q, c = _matrix(queries.column("vector"), width), _matrix(candidates.column("vector"), width)
        query_ids, ids = queries.column("vec_id").to_numpy(), candidates.column("vec_id").to_numpy()
        margin = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(c, axis=1).max()
        for begin in range(0, len(q), 256):
            near = q[begin : begin + 256] @ c.T
            near[query_ids[begin : begin + 256, None] == ids] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
            for i, (row, floor) in enumerate(zip(near, least, strict=True), begin):
                # Equal vectors may differ here in the last digits, so all close ones are scored again, one like the other.
                rows = np.flatnonzero((row >= floor - margin[i]) & (row > -np.inf))
                score = (c[rows] * q[i]).sum(axis=1)
                best = np.lexsort((ids[rows], -score))[:k]
                out["query_id"].append(np.full(len(best), query_ids[i]))
                out["vec_id"].append(ids[rows[best]])
                out["score"].append(score[best])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({name: np.concatenate([np.empty(0, kind), *out[name]]).astype(kind) for name, kind in kinds.items()})


def nearest_in_partitions(queries: DataFrame, index: DataFrame, model: PartitionModel, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products among the vectors of its most probable parts.

    ``queries`` holds ``vec_id`` and ``vector``, ``index`` comes from
    :func:`index_vectors`; a candidate with the query's own id is left out.  A
    query takes further parts while those so far hold fewer than ``k`` others.
    Repeated query rows give one list, repeated candidates count each time.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.

    A part meets its queries in blocks of bounded size, so copies of one vector,
    which share a part, spread over several tasks.
    """
    spark = index.sparkSession
    held = np.zeros(model.weights.shape[1], np.int64)
    for part, rows in index.groupBy("part").count().collect():  # one row for each part
        held[part] = rows
    shared = spark.sparkContext.broadcast((model, held))

    @F.arrow_udf("array<int>")
    def probed(batch: pa.Array) -> pa.Array:
        model, held = shared.value
        order = np.argsort(-model.query_shares(_matrix(batch, model.width)), axis=1)
        reached = held[order].cumsum(axis=1)
        count = np.maximum((reached <= k).sum(axis=1) + 1, model.probes)
        return pa.array([row[:n].tolist() for row, n in zip(order, count, strict=True)], pa.list_(pa.int32()))

    asked = stored(queries.dropDuplicates(["vec_id"]).select("vec_id", "vector", F.explode(probed("vector")).alias("part")), "vector-queries")
    query_blocks = {part: -(-rows // BLOCK_QUERIES) for part, rows in asked.groupBy("part").count().collect()}
    blocks = F.array(*(F.struct(F.lit(max(1, -(-int(n) // BLOCK_VECTORS))).alias("c"), F.lit(query_blocks.get(part, 0)).alias("q")) for part, n in enumerate(held)))

    def met(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one block of their part's own kind, once for every block of the other."""
        sized = rows.withColumn("blocks", F.get(blocks, F.col("part")))
        spread = F.pmod(F.xxhash64("vec_id"), F.col(f"blocks.{own}")).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.col(f"blocks.{other}")), lambda b: b < F.col(f"blocks.{other}"))
        return sized.select("part", spread.alias(own), F.explode(others).alias(other), "vec_id", "vector")

    left = met(asked, "q", "c").groupBy("part", "c", "q")
    right = met(index, "c", "q").groupBy("part", "c", "q")
    found = left.cogroup(right).applyInArrow(lambda a, b: rank_block(a, b, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
