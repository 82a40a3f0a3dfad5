"""Test graph traversals against brute-force reference implementations."""

import random

import pytest

from dealerlake.operators import graphs
from dealerlake.session import materialize, create_small_df
from tests.support import collect_tuples


def create_edges_df(spark, links):
    return create_small_df(spark, links, "source STRING, target STRING")


def generate_random_edges(seed, nodes, links):
    rng = random.Random(seed)
    return [
        (f"{seed}-{rng.randrange(nodes)}", f"{seed}-{rng.randrange(nodes)}")
        for _ in range(links)
    ]


def generate_path_edges(length):
    node_ids = [
        f"n{number}"
        for number in random.Random(0).sample(range(10 * length), length + 1)
    ]
    return list(zip(node_ids, node_ids[1:]))


def find_roots_bfs(links):
    links = {(source, target) for source, target in links if source != target}
    nodes = {node for edge in links for node in edge}
    frontier = {node: node for node in nodes - {target for _, target in links}}
    visited, depth = {}, 0
    while frontier:
        visited |= {node: (root, depth) for node, root in frontier.items()}
        candidates = [
            (target, frontier[source]) for source, target in links if source in frontier
        ]
        frontier = {
            node: root
            for node, root in sorted(candidates, reverse=True)
            if node not in visited
        }
        depth += 1
    return sorted((node, *visited.get(node, (None, None))) for node in nodes)


def compute_reference_components(links):
    components = {}
    for edge in links:
        members = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(members, members)
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.fixture
def steps(monkeypatch):
    """Record the input directories of each materialized step."""
    input_dirs_per_step = []

    def materialize_spy(df):
        input_dirs_per_step.append(
            {file.rpartition("/")[0] for file in df.inputFiles()}
        )
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return input_dirs_per_step


# Sixty disjoint graphs from sparse to dense, with cycles, self-loops and duplicate edges.
RANDOM_GRAPH_EDGES = [
    edge
    for seed in range(60)
    for edge in generate_random_edges(seed, nodes=25, links=10 + seed)
]


def test_nearest_roots_match_bfs_on_random_graphs(spark):
    assert collect_tuples(
        graphs.find_nearest_roots(create_edges_df(spark, RANDOM_GRAPH_EDGES))
    ) == find_roots_bfs(RANDOM_GRAPH_EDGES)


def test_nodes_in_or_downstream_of_cycle_have_no_root(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e")]
    assert collect_tuples(graphs.find_nearest_roots(create_edges_df(spark, edges))) == [
        (node, None, None) for node in "abcd"
    ]


def test_nearest_roots_converge_quickly_on_long_chain_with_alternate_paths(
    spark, steps
):
    edges = generate_path_edges(600)
    edges += [
        edge
        for source, target in edges[::3]
        for edge in ((source, source + "x"), (source + "x", target))
    ]
    assert collect_tuples(
        graphs.find_nearest_roots(create_edges_df(spark, edges))
    ) == find_roots_bfs(edges)
    assert len(steps) <= 15


def test_each_step_on_layered_graph_reads_only_previous_step(spark, steps):
    edges = [
        (f"{source}{layer}", f"{target}{layer + 1}")
        for layer in range(6)
        for source in "ab"
        for target in "ab"
    ]
    assert collect_tuples(
        graphs.find_nearest_roots(create_edges_df(spark, edges))
    ) == find_roots_bfs(edges)
    assert max(map(len, steps)) == 1


def test_connected_components_match_reference_on_random_graphs(spark):
    assert collect_tuples(
        graphs.connected_components(create_edges_df(spark, RANDOM_GRAPH_EDGES))
    ) == compute_reference_components(RANDOM_GRAPH_EDGES)


def test_connected_components_converge_quickly_on_long_chain(spark, steps):
    edges = generate_path_edges(500)
    assert collect_tuples(
        graphs.connected_components(create_edges_df(spark, edges))
    ) == compute_reference_components(edges)
    assert len(steps) <= 25
