import random

from rosterstar.operators.linkage import connected_components


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (9, "b"), (1, "c"), (2, "d"), (7, "d"), (7, "e"), (4, "e")], "node bigint, key string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 7: 2, 4: 2}


def test_connected_components_match_a_plain_grouping_on_long_chains(spark):
    rnd = random.Random(11)
    edges = [(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(300) if i % 50] + [(rnd.randrange(1000, 1200), f"r{rnd.randrange(150)}") for _ in range(250)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for node, key in edges:
        a, b = sorted((find(node), find(first.setdefault(key, node))))
        parent[b] = a
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node bigint, key string")).collect()}
    assert got == {node: find(node) for node, _ in edges}
