import random
from itertools import pairwise

import pytest

from salesmill.operators import graph
from salesmill.operators.graph import (
    connected_components,
    transitive_closure,
    upstream_sums,
)
from salesmill.sources.scratch import materialize
from tests.comparison import to_sorted_tuples


def random_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(5)
    return {
        "no edges": [],
        "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, 5), (5, 6), (6, 4)],
        "hub with the largest id": [(node, 999) for node in range(60)],
        "long chains": [
            *pairwise(range(200, 270)),
            *pairwise(rng.sample(range(100), 100)),
        ],
        "forks into loops": [
            (1, 2),
            (1, 3),
            (2, 4),
            (3, 4),
            (4, 5),
            (5, 1),
            (0, 1),
            (5, 6),
            (6, 7),
            (7, 8),
            (8, 7),
        ],
        "sparse": [(rng.randrange(120), rng.randrange(120)) for _ in range(110)],
    }


def reachable_nodes(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    reachable = {}
    for origin in {node for edge in edges for node in edge}:
        visited = {origin}
        while frontier := {dst for src, dst in edges if src in visited} - visited:
            visited |= frontier
        reachable[origin] = visited
    return reachable


@pytest.fixture(params=random_graphs())
def edges(request):
    return random_graphs()[request.param]


def test_connected_components_match_bfs(spark, edges):
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    expected = sorted(
        (node, min(component))
        for node, component in reachable_nodes(undirected_edges).items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_transitive_closure_matches_bfs(spark, edges):
    expected = sorted(
        (origin, node)
        for origin, nodes in reachable_nodes(edges).items()
        for node in nodes - {origin}
    )
    assert (
        to_sorted_tuples(
            transitive_closure(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_upstream_sums_match_bfs(spark):
    edges = [
        (1000 * n + a, 1000 * n + b)
        for n, subgraph in enumerate(random_graphs().values())
        for a, b in subgraph
    ]
    reachable = reachable_nodes(edges) | {-1: {-1}}
    expected = sorted(
        (node, sum(origin for origin in reachable if node in reachable[origin]))
        for node in reachable
    )
    amounts = spark.createDataFrame(
        [(node, node) for node in reachable], "node long, amount long"
    )
    assert (
        to_sorted_tuples(
            upstream_sums(amounts, spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_upstream_sums_avoid_quadratic_intermediates_for_long_chain_into_cycle(
    spark, monkeypatch
):
    intermediates = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: intermediates.append(materialize(df)) or intermediates[-1],
    )
    nodes = spark.range(500).toDF("node")
    sums = upstream_sums(
        nodes.selectExpr("node", "1L AS n"),
        nodes.selectExpr("node", "if(node < 499, node + 1, 250)"),
    )
    assert to_sorted_tuples(sums) == [
        (node, node + 1 if node < 250 else 500) for node in range(500)
    ]
    assert max(df.count() for df in intermediates) <= 500
