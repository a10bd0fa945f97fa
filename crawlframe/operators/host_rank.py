"""PageRank of hosts: which sites other sites link to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import url
from crawlframe.session import shared_work_dir

DAMPING = 0.85
# Rounds between two looks at how far the ranks still are from their solution.
ROUNDS = 8


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Written once to the shared folder: lineage ends here and sizes are known to the planner."""
    path = f"{shared_work_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def host_link_rank(graph: DataFrame, precision: float = 1e-6) -> DataFrame:
    """``host, in_hosts, out_hosts, rank`` from a page link graph (``source_uri, link_url``).

    A host links to another when any of its pages does, however often; links
    within a host make no edge.  Ranks sum to 1, each within a relative
    ``precision`` of the solution with damping 0.85 in which hosts that link
    nowhere pass their rank to all alike.

    That solution is proportional to the one of ``y(B) = 1 + 0.85 * sum(y(A) /
    out(A))``, so hosts without links need no care until the end.  From ``y = 1``
    values only grow.  With ``d`` the damping over the rounds of one step and
    ``D`` the sum of all growth in it, no more than ``D * d / (1 - d)`` is to come,
    which is the stopping rule, as no value is below 1.
    """
    ends = graph.select(*(F.lower(url.url_parts(F.col(c))["host"]).alias(c[0]) for c in ("source_uri", "link_url")))
    pairs = _stored(ends.where("s <> '' and l <> ''").distinct(), "host-pairs")
    edges = pairs.where("s <> l")
    degrees = edges.select(F.col("s").alias("host"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        edges.select(F.col("l").alias("host"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    alone = pairs.select(F.col("s").alias("host"), F.lit(0).alias("i"), F.lit(0).alias("o"))
    hosts = _stored(
        degrees.unionByName(alone).groupBy("host").agg(F.sum("i").alias("in_hosts"), F.sum("o").alias("out_hosts")), "hosts"
    )
    shares = hosts.where("out_hosts > 0").select(F.col("host").alias("s"), (DAMPING / F.col("out_hosts")).alias("share"))
    weighted = _stored(edges.join(shares, "s"), "host-edges")

    base = hosts.select("host", F.lit(1.0).alias("value"))
    values, fading = base, DAMPING**ROUNDS
    while True:
        later = values
        for _ in range(ROUNDS):
            passed = weighted.join(later, F.col("s") == F.col("host")).select(F.col("l").alias("host"), (F.col("value") * F.col("share")).alias("value"))
            later = base.unionByName(passed).groupBy("host").agg(F.sum("value").alias("value"))
        later = _stored(later, "host-ranks")
        before, after = (v.agg(F.sum("value")).first()[0] or 0.0 for v in (values, later))
        values = later
        if (after - before) * fading / (1 - fading) <= precision / 4:
            break
    return hosts.join(values, "host").select("host", "in_hosts", "out_hosts", (F.col("value") / F.lit(after or 1.0)).alias("rank"))
