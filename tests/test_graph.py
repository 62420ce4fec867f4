"""Connected components against a plain union-find on made-up graphs."""

from __future__ import annotations

import random

from starlayer.operators.graph import connected_components, star_edges


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_chain_hub_and_singletons(spark):
    rng = random.Random(3)
    names = [f"p{i:04d}" for i in range(400)]
    chain = names[:150]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [("p0399", n) for n in names[200:260]]
    edges += [(rng.choice(names[300:350]), rng.choice(names[300:350])) for _ in range(40)]
    nodes_df = spark.createDataFrame([(n,) for n in names], "node string")
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes_df, edges_df).collect()}
    assert got == _union_find(names, edges)


def test_star_edges_keep_connectivity(spark):
    members = spark.createDataFrame([("g1", "b"), ("g1", "a"), ("g1", "c"), ("g2", "d")], "grp string, node string")
    assert sorted(tuple(r) for r in star_edges(members, "grp", "node").collect()) == [("b", "a"), ("c", "a")]
