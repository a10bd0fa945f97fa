"""Host ranks against a dense solution."""

import numpy as np

from crawlframe.operators.host_rank import host_link_rank

LINKS = "source_uri string, link_url string"


def test_ranks_equal_the_dense_solution(spark):
    random = np.random.default_rng(5)
    pairs = {(int(a), int(b)) for a, b in random.integers(0, 25, (60, 2)) if a < 20}
    rows = [(f"http://H{a}.example/{n}", f"https://h{b}.example/") for a, b in pairs for n in range(2)]
    rows += [("http://own.example/a", "http://own.example/b"), ("urn:x", "http://h1.example/")]
    found = {r.host: r for r in host_link_rank(spark.createDataFrame(rows, LINKS)).collect()}

    hosts = sorted({f"h{x}.example" for pair in pairs for x in pair} | {"own.example"})
    links = np.zeros((len(hosts), len(hosts)))
    for a, b in pairs:
        if a != b:
            links[hosts.index(f"h{b}.example"), hosts.index(f"h{a}.example")] = 1
    out = links.sum(axis=0)
    steps = np.where(out > 0, links / np.maximum(out, 1), 1 / len(hosts))
    rank = np.linalg.solve(np.eye(len(hosts)) - 0.85 * steps, np.full(len(hosts), 0.15 / len(hosts)))
    assert sorted(found) == hosts
    assert np.allclose([found[h]["rank"] for h in hosts], rank, rtol=1e-6, atol=0)
    assert [found[h].out_hosts for h in hosts] == out.tolist()
    assert [found[h].in_hosts for h in hosts] == links.sum(axis=1).tolist()
    assert abs(sum(r["rank"] for r in found.values()) - 1) < 1e-9
    assert host_link_rank(spark.createDataFrame([], LINKS)).count() == 0
