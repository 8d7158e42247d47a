"""Connected components against a plain union-find on made-up graphs."""

import random

import pytest

from rostermill.operators.graph import connected_components


def union_find(edges):
    up = {}

    def root(x):
        up.setdefault(x, x)
        while up[x] != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        if a != b:
            up[max(a, b)] = min(a, b)
    return {x: root(x) for x in up}


def components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(df).collect()}


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_long_path_is_one_component(spark, order):
    ids = list(range(1000))
    if order == "descending":
        ids.reverse()
    elif order == "shuffled":
        random.Random(5).shuffle(ids)
    found = components(spark, list(zip(ids, ids[1:])))
    assert len(found) == 1000 and set(found.values()) == {0}


def test_random_graph_with_hub_loops_and_nulls(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)] + [(7, x) for x in range(500, 560)]
    clean = [(a, b) for a, b in edges if a != b]
    assert components(spark, edges + [(None, 3), (4, None)] + edges[:20]) == union_find(clean)


def test_no_edges(spark):
    assert components(spark, []) == {}
