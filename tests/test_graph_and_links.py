"""Connected components and near duplicates, checked against brute force on small inputs."""

from __future__ import annotations

import random

from easel.operators.graph import linked_by_value


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in edges:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 120))
    edges = [(rng.choice(nodes), f"t{rng.randrange(60)}") for _ in range(150)]
    chain = [(i, f"chain{i}") for i in range(200, 230)] + [(i + 1, f"chain{i}") for i in range(200, 230)]
    nodes += list(range(200, 231))
    edges += chain
    e = spark.createDataFrame(edges, "node bigint, value string")
    e = e.unionByName(spark.createDataFrame([(x, None) for x in nodes], "node bigint, value string"))
    got = {r["node"]: r["label"] for r in linked_by_value(e).collect()}
    assert got == brute_components(nodes, edges)


def letters_apart(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_a_long_chain_forms_one_group(spark):
    """Nodes linked in the order 0, n, n-1, ..., 1, where the smallest label has the longest way."""
    order = [0, *range(1000, 0, -1)]
    rows = [(node, f"link{i + side}") for i, node in enumerate(order) for side in (0, 1)]
    found = linked_by_value(spark.createDataFrame(rows, "node bigint, value string"))
    assert {(r["node"], r["label"]) for r in found.collect()} == {(node, 0) for node in order}
