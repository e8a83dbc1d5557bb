"""Connected components against a plain union of sets."""

import random

import pytest

from firmlens.llm.components import connected_components


def smallest_reachable(edges):
    root = {n: n for edge in edges for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {n: r for n, r in root.items() if n != r}


RANDOM = random.Random(5)
GRAPHS = {
    "none": [],
    "loops": [(1, 1), (2, 2)],
    "stars": [(1, n) for n in range(2, 9)] + [(20, 21)],
    "path": [(n, n + 1) for n in range(40)],
    "hub in the middle": [(50, n) for n in range(100)] + [(200, 50)],
    "random": [(RANDOM.randrange(150), RANDOM.randrange(150)) for _ in range(110)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_node_finds_its_smallest(spark, name):
    edges = GRAPHS[name] + GRAPHS[name][:3]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == smallest_reachable(edges)
