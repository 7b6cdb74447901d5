import random
from collections import defaultdict
from itertools import pairwise

import pytest

from cardshelf.operators import graph
from cardshelf.workspace import materialize, create_small_df, store
from tests.samples import collect_sorted_rows


def generate_mixed_graph():
    """Return edges and sources for a chain, ring, star, ladder and sparse random graph with shuffled node IDs."""
    rng = random.Random(1)
    edges = [
        *pairwise(range(40)),
        *pairwise([*range(40, 53), 40]),
        *((60, leaf) for leaf in range(61, 140)),
    ]
    edges += [(node, node + step) for node in range(140, 150) for step in (1, 2)]
    edges += [tuple(rng.sample(range(160, 300), 2)) for _ in range(110)]
    node_ids = rng.sample(range(300), 300)
    return [(node_ids[a], node_ids[b]) for a, b in edges], [
        node_ids[node] for node in (0, 30, 70, 71, 140, 200, 250, 55)
    ]


def make_edges_df(spark, edges):
    return create_small_df(
        spark,
        {edge for a, b in edges for edge in ((a, b), (b, a))},
        "node int, neighbour int",
    )


def shortest_distances(start, edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


@pytest.fixture
def tables_written(monkeypatch):
    written = []
    monkeypatch.setattr(graph, "store", lambda df: written.append(df) or store(df))
    monkeypatch.setattr(
        graph, "materialize", lambda df: written.append(df) or materialize(df)
    )
    return written


@pytest.fixture
def frontier_sizes(monkeypatch):
    """Record the number of nodes stored in each search iteration."""
    sizes = []

    def store_spy(df):
        stored_df = store(df)
        if "hops" in df.columns:
            sizes.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(graph, "store", store_spy)
    return sizes


@pytest.mark.parametrize(
    ("links_per_task", "both_ways"), [(10, True), (10, False), (10_000, True)]
)
def test_components_match_breadth_first_search(
    spark, monkeypatch, links_per_task, both_ways
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    edges, _ = generate_mixed_graph()
    edges_df = (
        make_edges_df(spark, edges)
        if both_ways
        else create_small_df(spark, edges, "node int, neighbour int")
    )
    members = defaultdict(set)
    for node, component in graph.connected_components(edges_df).collect():
        members[component].add(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == shortest_distances(component, edges).keys()
        for component, nodes in members.items()
    )


def test_nearest_sources_match_breadth_first_search(spark):
    edges, sources = generate_mixed_graph()
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source, edges).items():
            candidates_by_node[node].append((hops, source))
    nearest_df = graph.nearest_sources(
        make_edges_df(spark, edges), create_small_df(spark, zip(sources), "node int")
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_long_chain_converges_to_one_component_in_few_iterations(
    spark, monkeypatch, tables_written
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 100)
    components_df = graph.connected_components(
        make_edges_df(spark, pairwise(range(2000)))
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [2000]
    assert len(tables_written) < 50


@pytest.mark.parametrize(("length", "twig_length"), [(2000, 0), (500, 1), (500, 2)])
def test_nearest_sources_traverses_long_path_in_few_iterations(
    spark, frontier_sizes, length, twig_length
):
    edges = list(pairwise(range(length)))
    edges += [(node, node + length) for node in range(twig_length * length)]
    nearest_df = graph.nearest_sources(
        make_edges_df(spark, edges), create_small_df(spark, [(0,)], "node int")
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, hops, 0) for node, hops in shortest_distances(0, edges).items()
    )
    assert len(frontier_sizes) < 30
    assert sum(frontier_sizes) < 2 * len(edges)
