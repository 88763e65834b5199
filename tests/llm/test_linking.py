"""Tests for tiled pair generation and connected components."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from rollbook.llm import linking
from rollbook.llm.arrays import run_offsets
from rollbook.llm.linking import (
    TILE_KEY,
    components,
    into_tiles,
    link_groups,
    tile_pairs,
)
from tests.llm.corpus import reference_connected_components


def make_members_df(spark, component_ids: list[int]):
    nodes = list(range(len(component_ids)))
    ones = [1] * len(component_ids)
    columns = {
        "node": nodes,
        "variant": nodes,
        "known": component_ids,
        "group": ones,
        "weight": ones,
    }
    return spark.createDataFrame(pa.table(columns))


def test_members_of_different_components_are_paired_exactly_once(spark):
    component_ids = [0] * 40 + [1] * 10 + list(range(2, 22))
    tiles = (
        into_tiles(make_members_df(spark, component_ids), block_weight=8)
        .orderBy(*TILE_KEY, "block")
        .toArrow()
    )
    offsets = run_offsets(*(tiles[name].to_numpy() for name in TILE_KEY))
    node_ids = tiles["node"].to_numpy()
    pair_counts = Counter(
        tuple(sorted(pair))
        for left, right in tile_pairs(tiles, offsets)
        for pair in zip(node_ids[left], node_ids[right])
    )
    assert {
        pair_counts[a, b]
        for a, b in combinations(range(70), 2)
        if component_ids[a] != component_ids[b]
    } == {1}
    assert (offsets[1:] - offsets[:-1]).max() < 32


def test_large_component_is_replicated_once_per_block_of_other_members(spark):
    tiles_df = into_tiles(make_members_df(spark, [0] * 5000 + [1, 2]), block_weight=50)
    assert tiles_df.count() == 5000 + 2 * 101
    assert into_tiles(make_members_df(spark, [0] * 5000), block_weight=50).count() == 0


def test_duplicates_matching_only_the_original_need_no_extra_tiles(spark, monkeypatch):
    def make_matcher(rows, _):
        is_original = rows["node"].to_numpy() == 77
        return lambda left, right: is_original[left] | is_original[right]

    def into_tiles_spy(*args):
        captured_tiles.append(into_tiles(*args))
        return captured_tiles[-1]

    captured_tiles = []
    monkeypatch.setattr(linking, "into_tiles", into_tiles_spy)
    nodes_df = spark.range(600).selectExpr(
        "id node",
        "id variant",
        "array(1L) groups",
        "1 weight",
        "int(id = 77) centrality",
    )
    components_df = components(link_groups(nodes_df, make_matcher, block_weight=16))
    assert components_df.filter("component = 0").count() == 600
    assert [tiles_df.count() for tiles_df in captured_tiles] == [0]


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(900, 1000))]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    components_df = components(
        spark.createDataFrame(edges, "src bigint, dst bigint"), links_per_task
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
