"""The prefix trie of conversations: which turns many of them begin with.

Conversations are sorted by their turns, so that those sharing a prefix stand
together.  The length of the common prefix of every two neighbours goes into a
sparse table of range minima; from any conversation, a prefix finds the others
that begin with it by one binary search to the left and one to the right, each
prefix on its own.  Sums over such an interval then describe the whole subtree.

The sorted conversations are cut into blocks of bounded size.  Everything a node
is told by is a sum or a minimum over its members, so the pieces of a node that
spans several blocks are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from crawlframe.llm.common import stored

# Turns per block: a few MB.
BLOCK_TURNS = 1 << 15

PIECE = (
    "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, open boolean, parent_open boolean, parent_conv_id bigint, ends string, block bigint"
)


class RangeMinimum:
    """Least value of any stretch of an array, from a table of stretches of 2, 4, 8, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (step := 1 << len(self.levels) - 1) <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of ``values[first..last]`` for each pair of bounds."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            rows = level == k
            out[rows] = np.minimum(self.levels[k][first[rows]], self.levels[k][last[rows] + 1 - (1 << k)])
        return out


def member_intervals(common: np.ndarray, start: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share ``depth`` turns with conversation ``start``.

    ``common[i]`` is the number of turns that conversations ``i - 1`` and ``i``
    share (its first value is not read).
    """
    table = RangeMinimum(common)
    left, right = start.copy(), start.copy()
    for k in reversed(range(len(table.levels))):
        step, minima = 1 << k, table.levels[k]
        # common[left - step + 1 .. left] and common[right + 1 .. right + step]
        ok = left - step >= 0
        ok[ok] = minima[left[ok] - step + 1] >= depth[ok]
        left[ok] -= step
        ok = right + step < len(common)
        ok[ok] = minima[right[ok] + 1] >= depth[ok]
        right[ok] += step
    return left, right


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """Turns that two conversations share; equal prefix digests mean equal prefixes."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle - 1] == b[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return low


def trie_block(conv_ids: list[int], paths: list[list[bytes]], sizes: list[list[int]], before: int, after: int, block: int) -> dict[str, list]:
    """The nodes of one sorted block, or their pieces in it, as columns of ``PIECE``.

    ``before`` and ``after`` are the turns that its first and last conversation
    share with their neighbours outside, -1 where there is none.
    """
    n = len(conv_ids)
    lengths = np.array([len(p) for p in paths], np.int64)
    common = np.array([before, *(_shared(a, b) for a, b in zip(paths, paths[1:], strict=False))], np.int64)
    ids = np.array(conv_ids, np.int64)

    # One candidate for every conversation and depth, the root included.
    offset = np.concatenate([[0], np.cumsum(lengths + 1)])
    start = np.repeat(np.arange(n), lengths + 1)
    depth = np.arange(offset[-1]) - offset[start]
    left, right = member_intervals(common, start, depth)
    _, chosen, node_of = np.unique(left * (lengths.max() + 1) + depth, return_index=True, return_inverse=True)
    start, depth, left, right = start[chosen], depth[chosen], left[chosen], right[chosen]

    # Bytes of a conversation's first turns, by the same offsets.
    so_far = np.concatenate([np.cumsum([0, *s]) for s in sizes]).astype(np.int64)
    total = so_far[offset[1:] - 1]
    above = so_far[offset[start] + np.maximum(depth - 1, 0)]
    # Bytes that each conversation is the first one to have.
    new = total - so_far[offset[:-1] + np.maximum(common, 0)]
    upto, new_upto = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(new)])
    goes_on = (left == 0) & (before >= depth)  # from the block before
    members = right - left + 1
    first_new = np.where(goes_on, new[left], total[left] - above)
    saved = upto[right + 1] - upto[left] - members * above - (new_upto[right + 1] - new_upto[left + 1]) - first_new

    leaf = np.concatenate([[0], np.cumsum(np.append(common[1:], after) < lengths)])
    parent = np.where(depth > 0, node_of[np.maximum(chosen - 1, 0)], -1)
    children = np.bincount(parent[(parent >= 0) & ~goes_on], minlength=len(chosen))
    is_open = goes_on | ((right == n - 1) & (after >= depth))
    least_id = RangeMinimum(ids).least(left, right)

    ends: list[list[str]] = [[] for _ in chosen]
    for conv_id, node in zip(conv_ids, node_of[offset[1:] - 1], strict=True):
        ends[node].append(str(conv_id))

    def digest(i: int, d: int) -> bytes | None:
        return paths[i][d - 1] if d > 0 else b"" if d == 0 else None

    return {
        "node": [digest(i, d) for i, d in zip(start, depth, strict=True)],
        "parent": [digest(i, d - 1) for i, d in zip(start, depth, strict=True)],
        "depth": depth,
        "conv_id": least_id,
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaf[right + 1] - leaf[left],
        "saved_tokens": saved,
        "open": is_open,
        "parent_open": is_open[parent] & (parent >= 0),
        "parent_conv_id": [i if p >= 0 else None for i, p in zip(least_id[parent].tolist(), parent, strict=True)],
        "ends": [",".join(e) or None for e in ends],
        "block": [block] * len(chosen),
    }


_PIECE_TYPES = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}
_PIECE_SCHEMA = pa.schema([(name, _PIECE_TYPES[kind]) for name, kind in (c.split() for c in PIECE.split(", "))])


def _block_nodes(block: pa.Table) -> pa.Table:
    rows = sorted(
        zip(*(block.column(c).to_pylist() for c in ("path", "conv_id", "sizes")), strict=True), key=lambda row: row[:2]
    )
    paths, ids, sizes = zip(*rows, strict=True)
    place = [block.column(c)[0].as_py() for c in ("before", "after", "block")]
    columns = trie_block(list(ids), list(paths), list(sizes), *place)
    return pa.table([pa.array(columns[f.name], f.type) for f in _PIECE_SCHEMA], schema=_PIECE_SCHEMA)


@F.arrow_udf(ArrayType(BinaryType()))
def _prefix_digests(turns: pa.Array) -> pa.Array:
    """For every conversation, a digest of its first turn, its first two turns, and so on."""
    out = []
    for digests in turns.to_pylist():
        path, last = [], b""
        for digest in digests:
            last = hashlib.blake2b(last + digest, digest_size=16).digest()
            path.append(last)
        out.append(path)
    return pa.array(out, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as ``conv_id``, ``path`` (digests of its prefixes) and ``sizes`` (bytes of its texts).

    A conversation takes 24 bytes for each turn here, whatever its texts.
    """
    texts = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    turn = F.struct("turn", F.unhex(F.md5(F.concat(*map(F.md5, texts)))).alias("digest"), F.octet_length(texts[1]).cast("long").alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = gathered.select("conv_id", _prefix_digests("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))
    return stored(paths, "conversation-paths")


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's comma-joined ``ends``, which follow each other."""
    current, digest, done = None, None, []
    for batch in batches:
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if node == current:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ends.encode())
    if digest:
        done.append((current, digest.hexdigest()))
    nodes, digests = zip(*done, strict=True) if done else ((), ())
    yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])


def conversation_trie(paths: DataFrame) -> DataFrame:
    """All prefixes of the conversations in :func:`conversation_paths`, one row each.

    * ``node``: the prefix's digest, empty for the root, the prefix of no turns;
    * ``conv_id``: the smallest conversation that begins with it; ``depth``: its turns;
    * ``parent_conv_id``: ``conv_id`` of the prefix one turn shorter, null for the root;
    * ``n_convs``: conversations that begin with it; ``n_children``: next turns they
      have; ``n_leaves``: prefixes that begin with it and have no next turn;
    * ``saved_tokens``: over it and all longer prefixes, the bytes of the last text
      times the conversations beyond the first: what storing each prefix once saves;
    * ``ends_sha256``: SHA-256 of the ids, ascending and comma-joined, of the
      conversations that have no further turn; null if there are none.

    Null roles and texts count as empty; turns of one number go by their digests;
    rows without ``conv_id`` take no part; no conversations give no rows.
    """
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ordered = paths.repartitionByRange(max(1, -(-turns // BLOCK_TURNS)), "path", "conv_id")
    blocks = stored(ordered.withColumn("block", F.spark_partition_id()), "conversation-blocks")

    # One small row for each block: what its ends share with the next and the last block.
    place = F.struct("path", "conv_id")
    ends = blocks.groupBy("block").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    along = Window.orderBy("block")

    def shared(one: str, other: F.Column) -> F.Column:
        return F.coalesce(F.when(other.isNotNull(), F.size(F.array_intersect(one, other))), F.lit(-1))

    ends = ends.select(
        "block",
        shared("first.path", F.lag("last.path").over(along)).alias("before"),
        shared("last.path", F.lead("first.path").over(along)).alias("after"),
    )
    pieces = stored(blocks.join(ends, "block").groupBy("block").applyInArrow(_block_nodes, PIECE), "conversation-nodes")

    whole = pieces.where("not open").withColumn("ends_sha256", F.sha2(F.col("ends").cast("binary"), 256))
    # A node that spans blocks: a row for each of them, its ids in the blocks' order.
    spanning = pieces.where("open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = spanning.groupBy("node", "depth").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *sums, F.first("parent_open").alias("parent_open")
    )
    ends = spanning.where("ends is not null").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    joined = joined.join(ends.mapInArrow(_joined_digests, "node binary, ends_sha256 string"), "node", "left")
    nodes = whole.unionByName(joined, allowMissingColumns=True)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("spanning_parent"))
    below = nodes.where("parent_open").drop("parent_conv_id").join(parents, "parent").withColumnRenamed("spanning_parent", "parent_conv_id")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("not parent_open").select(columns).unionByName(below.select(columns))
