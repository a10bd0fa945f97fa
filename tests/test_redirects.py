"""Redirect chain resolution against a brute-force walk on made-up graphs."""

import random

import pytest

from crawlframe.operators.redirects import redirect_chains


def brute_force(edges):
    out = {}
    for start in edges:
        seen = {start}
        node, hops = start, 0
        while node in edges:
            node = edges[node]
            hops += 1
            if node in seen:
                out[start] = (None, hops, True)
                break
            seen.add(node)
        else:
            out[start] = (node, hops, False)
    return out


def run(spark, edges):
    df = spark.createDataFrame(list(edges.items()), "src string, dst string")
    return {r.source_uri: (r.final_uri, r.hops, r.cyclic) for r in redirect_chains(df).collect()}


def test_chains_cycles_and_self_loops(spark):
    # Made-up URIs: a chain, a two-cycle with a tail, a self-loop, a long chain.
    edges = {"a": "b", "b": "c", "x": "y", "y": "x", "t": "x", "s": "s", "u": "t"}
    edges.update({f"n{i}": f"n{i + 1}" for i in range(40)})
    assert run(spark, edges) == brute_force(edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_functional_graphs(spark, seed):
    rng = random.Random(seed)
    nodes = [f"u{i}" for i in range(120)]
    edges = {n: rng.choice(nodes + [f"end{i}" for i in range(10)]) for n in rng.sample(nodes, 100)}
    assert run(spark, edges) == brute_force(edges)
