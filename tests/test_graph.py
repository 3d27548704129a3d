from itertools import pairwise
from random import Random

from rollbook.operators import graph
from tests.builders import make_df, collect_sorted


def find_root_and_depth(pointers, node):
    visited = set()
    while node in pointers:
        if node in visited:
            return None, None
        visited.add(node)
        node = pointers[node]
    return node, len(visited)


def test_resolve_roots_handles_long_chains_trees_and_cycles(spark, monkeypatch):
    rng = Random(0)
    pointers = dict(pairwise(range(1_000)))
    pointers |= {node: rng.randrange(2_000, 2_330) for node in range(2_000, 2_300)}
    pointers |= dict(pairwise([*range(3_000, 3_100), 3_036])) | {4_000: 4_000}
    materialize_calls = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, original=graph.materialize: materialize_calls.append(1)
        or original(df),
    )

    roots_df = graph.resolve_roots(
        make_df(spark, "node BIGINT, target BIGINT", list(pointers.items()))
    )

    assert collect_sorted(roots_df) == [
        (node, *find_root_and_depth(pointers, node)) for node in sorted(pointers)
    ]
    assert len(materialize_calls) <= 11


def test_connected_components_match_reference_implementation(spark):
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(999, leaf) for leaf in range(500, 600)]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] + [(7_000, 7_000)]
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    components_df = graph.connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges)
    )

    assert collect_sorted(components_df) == sorted(
        (node, min(nodes)) for nodes in components if len(nodes) > 1 for node in nodes
    )


def test_empty_graph(spark):
    assert (
        graph.resolve_roots(make_df(spark, "node BIGINT, target BIGINT", [])).collect()
        == []
    )
    assert (
        graph.connected_components(make_df(spark, "a BIGINT, b BIGINT", [])).collect()
        == []
    )
