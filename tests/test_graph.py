import random
from collections import defaultdict

import pytest

from tests.support import to_multiset, create_df
from tickerloom.operators import graph


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per algorithm iteration by spying on `materialise_counted`."""
    calls, materialise = [], graph.materialise_counted
    monkeypatch.setattr(
        graph,
        "materialise_counted",
        lambda *args: calls.append(1) or materialise(*args),
    )
    return calls


def make_chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


def reference_bfs(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nearest, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        nearest |= frontier
        candidates = [
            ((hops + 1, src), n)
            for node, (hops, src) in frontier.items()
            for n in neighbours[node]
        ]
        frontier = {
            node: candidate
            for candidate, node in sorted(candidates, reverse=True)
            if node not in nearest
        }
    return nearest


def test_connected_components_handles_long_chain_hub_and_random_edges(spark, passes):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += (
        make_chain_edges(range(1000, 1300))
        + [(2000, n) for n in range(2001, 2300)] * 2
        + [(5000, 5000)]
    )
    nodes_by_component = defaultdict(set)
    components_df = graph.connected_components(create_df(spark, "a int, b int", edges))
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = {frozenset(reference_bfs(edges, [a])) for a, b in set(edges) if a != b}
    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == expected
    assert len(passes) < 20


def test_find_roots_computes_depths_and_detects_cycles(shuffling_spark, passes):
    rng = random.Random(3)
    parents = {n: rng.choice([None, *range(260)]) for n in range(250)}
    parents |= dict(make_chain_edges(range(1000, 1200)))
    # Add a chain of small IDs leading into a long cycle of larger IDs, plus a self-loop.
    parents |= dict(make_chain_edges([*range(2000, 2100), 2063])) | {3000: 3000}

    def get_root_and_depth(node):
        path = []
        while node not in path and parents.get(node) is not None:
            path.append(node)
            node = parents[node]
        return (
            (min(path[path.index(node) :]), None) if node in path else (node, len(path))
        )

    roots_df = graph.find_roots(
        create_df(shuffling_spark, "node int, parent int", parents.items())
    )
    assert to_multiset(roots_df) == to_multiset(
        (node, *get_root_and_depth(node)) for node in parents
    )
    assert len(passes) < 12


@pytest.mark.parametrize("single_steps", [1, graph.SINGLE_HOP_ITERATIONS])
def test_find_nearest_source_traverses_long_chains_in_few_iterations(
    spark, passes, single_steps
):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges += make_chain_edges([0, *range(1000, 1201), 1]) + make_chain_edges(
        [1100, *range(2000, 2050), 1120]
    )
    edges += make_chain_edges([3000, 3001, 3002, 3000])
    sources = [0, 1, 7, 9000]
    nearest_df = graph.find_nearest_source(
        create_df(spark, "a int, b int", edges),
        create_df(spark, "node int", [(source,) for source in sources]),
        single_steps,
    )
    assert to_multiset(nearest_df) == to_multiset(
        (node, *nearest) for node, nearest in reference_bfs(edges, sources).items()
    )
    assert len(passes) < 30
