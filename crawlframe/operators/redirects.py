"""Redirect chains captured in a crawl, followed to their final targets.

Each redirecting URL has one outgoing edge (its newest redirect), so the
redirects form a functional graph.  Chains are followed by pointer doubling:
every round joins the table of pointers with itself, so a chain of length
``d`` is resolved in ``log2(d)`` rounds and no path ever carries a list of
the nodes it visited.  Cycles are handled exactly:

1. Resolve every source that reaches a non-source; a round that resolves
   nothing proves that all the rest run into a cycle.
2. Among those, keep doubling until the set of pointer targets stops
   shrinking: that set is exactly the nodes on cycles.
3. Label each cycle with its smallest URI (doubling again) and count its
   length.
4. Resolve the tails with the cycle nodes as terminals.

A source that runs into a cycle gets ``hops`` = edges to the cycle plus the
cycle length (the edges followed until the first repeated URI).

Every round is checkpointed into the session's checkpoint folder so that
lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import http
from crawlframe.operators.positions import positions

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def redirect_edges(extracted: DataFrame) -> DataFrame:
    """One ``(src, dst)`` edge per redirecting URI: its newest redirect response.

    A ``Location`` with ``://`` is taken as is; one starting with ``/`` is
    appended to the source's scheme and authority; any other is skipped.
    Ties on capture time go to the smaller ``Location``.
    """
    uri = F.col("target_uri")
    location = http.header_value(F.col("http_headers"), "Location")
    after_scheme = F.instr(uri, "://")
    rest = F.substr(uri, after_scheme + 3)
    slash = F.instr(rest, "/")
    origin = F.when(
        (after_scheme > 0) & (slash > 0), F.substring(uri, 1, after_scheme + 1 + slash)
    ).otherwise(uri)
    redirects = extracted.where(
        (F.col("warc_type") == "response")
        & F.col("has_http")
        & F.col("status").isin(*REDIRECT_STATUSES)
        & uri.isNotNull()
    ).select("source_file", "record_index", "target_uri", "warc_date", location.alias("location"))
    resolved = (
        F.when(F.col("location").contains("://"), F.col("location"))
        .when(F.col("location").startswith("/"), F.concat(origin, F.col("location")))
    )
    edges = positions(
        redirects.where(F.col("location").isNotNull()),
        "target_uri", "warc_date", "location", resolved.alias("dst"),
    ).where(F.col("dst").isNotNull())
    best = edges.groupBy(F.col("target_uri").alias("src")).agg(
        F.min(F.struct((-F.unix_micros("warc_date")).alias("age"), "location", "dst")).alias("e")
    )
    return best.select("src", F.col("e.dst").alias("dst"))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round in the checkpoint folder to cut its lineage."""
    return df.checkpoint(eager=True)


def _resolve(edges: DataFrame) -> DataFrame:
    """Follow ``node -> nxt`` pointers until a node without an edge is reached.

    Returns ``node, final, hops, ptr``: ``final`` is the first node reached
    that has no edge and ``hops`` the edges followed; nodes that never get
    there (they run into a cycle) keep ``final`` null, with ``ptr`` some node
    ``2**k`` steps ahead.
    """
    nodes = edges.select(F.col("node").alias("known"))
    state = edges.join(nodes, edges.nxt == nodes.known, "left").select(
        "node",
        F.when(F.col("known").isNull(), F.col("nxt")).alias("final"),
        F.when(F.col("known").isNotNull(), F.col("nxt")).alias("ptr"),
        F.lit(1).alias("hops"),
    )
    state = _cut(state)
    while state.where(F.col("final").isNull()).limit(1).count() > 0:
        look = state.select(
            F.col("node").alias("l_node"), F.col("final").alias("l_final"),
            F.col("ptr").alias("l_ptr"), F.col("hops").alias("l_hops"),
        )
        # Finished nodes have no pointer; a key of their own spreads them over the tasks.
        ahead = F.coalesce(state.ptr, F.concat(F.lit("\0"), state.node))
        step = state.join(look, ahead == look.l_node, "left")
        newly = F.col("final").isNull() & F.col("l_final").isNotNull()
        step = step.select(
            "node",
            F.coalesce("final", "l_final").alias("final"),
            F.when(F.col("l_final").isNull(), F.col("l_ptr")).alias("ptr"),
            (F.col("hops") + F.coalesce(F.col("l_hops"), F.lit(0))).alias("hops"),
            newly.alias("newly"),
        )
        step = _cut(step)
        progressed = step.where("newly").limit(1).count() > 0
        state = step.drop("newly")
        if not progressed:
            break
    return state


def _cycle_nodes(cyclic: DataFrame) -> DataFrame:
    """Nodes on cycles, from ``node, ptr`` pointers of nodes that never terminate."""
    cur = cyclic.select("node", "ptr")
    size = cur.select("ptr").distinct().count()
    while True:
        look = cur.select(F.col("node").alias("l_node"), F.col("ptr").alias("l_ptr"))
        nxt = _cut(cur.join(look, cur.ptr == look.l_node).select("node", F.col("l_ptr").alias("ptr")))
        new_size = nxt.select("ptr").distinct().count()
        cur = nxt
        if new_size == size:
            break
        size = new_size
    return cur.select(F.col("ptr").alias("node")).distinct()


def _cycle_lengths(cycle_edges: DataFrame) -> DataFrame:
    """``node, cycle_len`` for every node of the cycle edges given."""
    state = _cut(cycle_edges.select("node", F.col("node").alias("label"), F.col("nxt").alias("ptr")))
    while True:
        look = state.select(
            F.col("node").alias("l_node"), F.col("label").alias("l_label"), F.col("ptr").alias("l_ptr")
        )
        step = state.join(look, state.ptr == look.l_node).select(
            "node",
            F.least("label", "l_label").alias("label"),
            F.col("l_ptr").alias("ptr"),
            (F.col("l_label") < F.col("label")).alias("changed"),
        )
        step = _cut(step)
        changed = step.where("changed").limit(1).count() > 0
        state = step.drop("changed")
        if not changed:
            break
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cycle_len"))
    return state.join(sizes, "label").select("node", "cycle_len")


def redirect_chains(edges: DataFrame) -> DataFrame:
    """Final target and hop count of every redirecting URI (see module doc)."""
    graph = _cut(edges.select(F.col("src").alias("node"), F.col("dst").alias("nxt")))
    state = _resolve(graph)
    finished = state.where(F.col("final").isNotNull()).select(
        F.col("node").alias("source_uri"),
        F.col("final").alias("final_uri"),
        F.col("hops").cast("int").alias("hops"),
        F.lit(False).alias("cyclic"),
    )
    cyclic = state.where(F.col("final").isNull())
    if cyclic.limit(1).count() == 0:
        return finished
    on_cycle = _cut(_cycle_nodes(cyclic))
    cycle_edges = graph.join(on_cycle, "node", "left_semi")
    lengths = _cut(_cycle_lengths(cycle_edges))
    tail_edges = graph.join(cyclic.select("node"), "node", "left_semi").join(on_cycle, "node", "left_anti")
    tails = _resolve(tail_edges).join(
        lengths.select(F.col("node").alias("final"), "cycle_len"), "final"
    )
    looped = tails.select(
        F.col("node").alias("source_uri"), (F.col("hops") + F.col("cycle_len")).alias("hops")
    ).unionByName(lengths.select(F.col("node").alias("source_uri"), F.col("cycle_len").alias("hops")))
    looped = looped.select(
        "source_uri",
        F.lit(None).cast("string").alias("final_uri"),
        F.col("hops").cast("int").alias("hops"),
        F.lit(True).alias("cyclic"),
    )
    return finished.unionByName(looped)
