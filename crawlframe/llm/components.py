"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the least id around that node."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its least node id.

    ``links`` has two integer columns, one row per link in any direction;
    nulls and self-links are ignored.  Returns ``node`` and ``component``.
    Links, labels and nodes stay distributed: each round is two joins and two
    pre-aggregated groupings, written to the shared folder, and the driver
    sees one checksum per round.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(mark) == before or not mark[0]:
            break
        before = tuple(mark)
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
