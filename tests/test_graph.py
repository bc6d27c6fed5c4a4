"""Connected components against a union-find over random small graphs."""

from __future__ import annotations

import random

import pytest

from pricelens.operators.graph import connected_components


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = {}
    for node, hub in edges:
        hubs.setdefault(hub, []).append(node)
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for x in range(n):
        comp.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comp.values() for x in c}


@pytest.mark.parametrize("seed", [3, 4])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 120
    edges = [(rng.randrange(n), f"h{rng.randrange(70)}") for _ in range(90)]
    edges += [(i, f"chain{i // 2}") for i in range(0, 40)] + [(i, f"chain{(i + 1) // 2}") for i in range(0, 40)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edf = spark.createDataFrame(edges, "node long, hub string")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, edf).collect()}
    assert got == union_find(n, edges)
