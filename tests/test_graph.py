"""Check graph algorithms against breadth-first search on a deep graph with cycles and a hub."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from rollbook.operators import graph
from rollbook.sources.scratch import materialize
from tests.support import collect_rows, collect_sorted_rows

NODES = random.Random(3).sample(range(-200, 200), 64)
EDGES = sorted(
    {
        *pairwise(NODES[:24]),
        *pairwise([*NODES[24:34], NODES[24]]),
        *pairwise([NODES[30], *NODES[34:38], NODES[36]]),
        *pairwise([NODES[37], NODES[38], NODES[37]]),
        (NODES[39], NODES[39]),
        (NODES[40], NODES[39]),
        (NODES[2], NODES[15]),
        (NODES[38], NODES[20]),
        *((node, NODES[41]) for node in NODES[42:60]),
    }
)


def reference_distances(start, edges=EDGES, barred=()):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = (
            {dst for src, dst in edges if src in frontier}
            - distances.keys()
            - set(barred)
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


def partition(labels_df):
    nodes_by_label = defaultdict(list)
    for node, label in collect_rows(labels_df.select("node", "label")):
        nodes_by_label[label].append(node)
    return sorted(tuple(sorted(group)) for group in nodes_by_label.values())


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.createDataFrame(EDGES, "src bigint, dst bigint").coalesce(2)
    )


def test_shortest_paths(edges):
    expected = [
        (node, *path) for node in NODES for path in reference_distances(node).items()
    ]
    assert collect_sorted_rows(graph.shortest_paths(edges)) == sorted(expected)


def test_handles_graph_with_exponentially_many_paths(spark):
    edge_rows = sorted({(n, (2 * n + bit) % 101) for n in range(101) for bit in (0, 1)})
    edges_df = materialize(spark.createDataFrame(edge_rows, "src bigint, dst bigint"))
    expected = [
        (node, *path)
        for node in range(101)
        for path in reference_distances(node, edge_rows).items()
    ]
    assert collect_sorted_rows(graph.shortest_paths(edges_df)) == sorted(expected)
    assert partition(graph.cycle_groups(edges_df)) == [tuple(range(101))]


def test_reachability_excludes_blocked_nodes_per_search(spark, edges):
    blocked_nodes = {"free": [], "detour": [NODES[15]], "shut": [NODES[1], NODES[26]]}
    origins = [
        (search_id, start, start)
        for search_id in blocked_nodes
        for start in (NODES[0], NODES[24])
    ]
    starts_df = spark.createDataFrame(origins, "who string, origin bigint, node bigint")
    blocked_df = spark.createDataFrame(
        [
            (search_id, node)
            for search_id in blocked_nodes
            for node in blocked_nodes[search_id]
        ],
        "who string, node bigint",
    )
    reachable_df = graph.reachable_avoiding(starts_df, edges, blocked_df).select(
        *starts_df.columns, "hops"
    )
    assert collect_sorted_rows(reachable_df) == sorted(
        (search_id, start, *path)
        for search_id, start, _ in origins
        for path in reference_distances(start, barred=blocked_nodes[search_id]).items()
    )


def test_longest_paths(edges):
    def reference_depth(node):
        if any(
            other in reference_distances(other) for other in reference_distances(node)
        ):
            return None
        return max(
            (1 + reference_depth(dst) for src, dst in EDGES if src == node), default=0
        )

    assert dict(collect_rows(graph.longest_paths(edges))) == {
        src: reference_depth(src) for src, _ in EDGES
    }


def test_longest_paths_handles_deep_chain(spark):
    chain_df = spark.range(1, 3000).selectExpr("id AS src", "id - 1 AS dst")
    assert collect_sorted_rows(graph.longest_paths(chain_df)) == [
        (n, n) for n in range(1, 3000)
    ]


def test_cycle_groups(edges):
    components = {
        tuple(sorted(b for b in reference_distances(a) if a in reference_distances(b)))
        for a in NODES
    }
    assert partition(graph.cycle_groups(edges)) == sorted(components - {()})


def test_connected_components(spark, edges):
    undirected_edges = [*EDGES, *((dst, src) for src, dst in EDGES)]
    components = {
        tuple(sorted({node, *reference_distances(node, undirected_edges)}))
        for node in NODES
    }
    nodes_df = spark.createDataFrame([(node,) for node in NODES], "node bigint")
    assert partition(graph.connected_components(nodes_df, edges)) == sorted(components)
