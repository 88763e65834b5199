"""Compare rows within candidate groups without materializing all pairs or collecting a group.

A *member* row has a bigint ``node``, a bigint ``group``, a ``weight`` and any columns needed for
comparison. Groups whose total weight exceeds `BLOCK_WEIGHT` are hash-partitioned into blocks. Tasks
process a group in *tiles* of at most two blocks and emit a few rows per member, never one per pair.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.arrays import row_indices, slices_by_size, reduce_rows, run_offsets
from rollbook.llm.frames import broadcast_if_small, shuffle_partitions
from rollbook.operators.skew import join_aggregates
from rollbook.sources.scratch import materialize, materialized, replace_checkpoint

BLOCK_WEIGHT = 512
LINKS_PER_TASK = 1_000_000

TILE_KEY = ["group", "tile_low", "tile_high"]

PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table, np.ndarray], PairTest]


def drop_singleton_groups(nodes: DataFrame) -> DataFrame:
    """Remove single-member groups from the ``groups`` array and drop rows with no groups left.

    Most rows belong only to singleton groups, so the check shuffles just the group and ``variant``,
    a hash that identifies the row. The remaining rows get a ``weight`` of 1.
    """
    members = nodes.select("variant", explode("groups").alias("group"))
    shared_df = materialize(
        members.groupBy("group").count().filter("count > 1").drop("count")
    )
    grouped = members.join(broadcast_if_small(shared_df), "group", "left_semi").groupBy(
        "variant"
    )
    grouped = grouped.agg(collect_set("group").alias("groups"), lit(1).alias("weight"))
    return nodes.drop("groups").join(grouped, "variant")


def link_groups(
    nodes: DataFrame, matcher: Matcher, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all within-group matches.

    The first pass partitions each large group into blocks using two independent hashes, and
    replicates its most central member to every block of one partitioning. If most members match
    each other or that hub, this connects them in linear time. A second pass compares all members
    that are still disconnected, so no match is missed.

    Args:
        nodes: Materialized DataFrame with ``node``, ``groups`` (an array), ``weight``,
            ``centrality`` and ``variant``, a hash of the remaining columns read by the matcher.
        matcher: Builds a row-pair predicate from a batch of tiles and their row offsets.
    """
    members = nodes.withColumn("group", explode("groups")).drop("groups")
    # Pack centrality into the high bits of a single bigint to keep the aggregation cheap.
    rank = expr("shiftleft(bigint(centrality), 48) | shiftrightunsigned(variant, 16)")
    n_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    group_stats = members.groupBy("group").agg(n_blocks, F.max(rank).alias("hub"))

    def link_tiles(tiled_df: DataFrame) -> DataFrame:
        links = map_tiles(
            tiled_df,
            lambda *args: _spanning_forest(*args, matcher),
            "src bigint, dst bigint",
        )
        return materialize(links.distinct())

    large_groups = materialize(group_stats.filter("blocks > 1"))
    seeds = when(isnull("blocks"), array(lit(0))).otherwise(lit([0, 1]))
    assigned_block = array(_assign_block(expr("ifnull(blocks, 1)"), col("way")))
    is_hub = (rank == col("hub")) & (col("way") == 0)
    target_blocks = when(is_hub, expr("sequence(0, blocks - 1)")).otherwise(
        assigned_block
    )
    links = link_tiles(
        members.join(large_groups, "group", "left")
        .withColumn("way", explode(seeds))
        .withColumn("place", explode(target_blocks))
        .withColumns(
            dict.fromkeys(["block", "tile_low", "tile_high"], expr("2 * place + way"))
        )
        .withColumn("known", col("node"))
        .drop("blocks", "hub", "way", "place", "centrality")
    )
    if large_groups.isEmpty():
        return links
    labelled_df = (
        members.join(large_groups, "group", "left_semi")
        .join(components(links), "node", "left")
        .withColumn("known", coalesce("component", "node"))
        .drop("component")
    )
    return links.unionByName(link_tiles(into_tiles(labelled_df, block_weight)))


def into_tiles(members: DataFrame, block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Replicate members into tiles, pairing group members that differ in ``known`` exactly once.

    Members with the same ``known`` value need no comparison. In a large group, the highest-weight
    such set is the core, and its blocks are paired only with non-core blocks. Use `tile_pairs` to
    enumerate the row pairs within a tile.
    """
    component_weights = members.groupBy("group", "known").agg(
        F.sum("weight").alias("weight")
    )
    layouts = materialize(
        component_weights.groupBy("group")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "known")).alias("core"),
        )
        .filter(col("total") > block_weight)
        .select(
            "group",
            col("core.known").alias("core"),
            ceil(col("core.weight") / block_weight).alias("core_blocks"),
            ceil((col("total") - col("core.weight")) / block_weight).alias(
                "rest_blocks"
            ),
        )
    )
    n_rest = coalesce("rest_blocks", lit(1))
    n_core = coalesce("core_blocks", lit(0))
    in_core = col("known").eqNullSafe(col("core"))
    n_paired_blocks = when(in_core, n_rest).otherwise(n_rest + n_core)
    return (
        members.join(layouts, "group", "left")
        .filter(n_paired_blocks > 0)
        .withColumn(
            "block",
            when(in_core, n_rest + _assign_block(n_core)).otherwise(
                _assign_block(n_rest)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("tile_low"),
            greatest("block", "partner").alias("tile_high"),
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: str,
    weight_at_once: int = 8 * BLOCK_WEIGHT,
) -> DataFrame:
    """Apply `func` to batches of complete tiles, each sorted by block, and their row offsets."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            offsets = _tile_offsets(table)
            weights = reduce_rows(np.add, table["weight"].to_numpy(), offsets)
            for tile_slice in slices_by_size(weights, weight_at_once):
                sub_offsets = offsets[tile_slice.start : tile_slice.stop + 1]
                yield func(
                    table[sub_offsets[0] : sub_offsets[-1]],
                    sub_offsets - sub_offsets[0],
                )

    # Small partitions can be CPU-heavy here, so set an explicit count to prevent AQE coalescing.
    shuffled_df = tiled_df.repartition(shuffle_partitions(tiled_df), *TILE_KEY)
    return shuffled_df.sortWithinPartitions(*TILE_KEY, "block").mapInArrow(
        process_partition, schema
    )


def tile_pairs(
    table: pa.Table, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of within-tile row index pairs, in order of increasing index distance.

    Each batch has at most one pair per left row. Two-block tiles yield only cross-block pairs.
    """
    block = table["block"].to_numpy()
    is_single_block = table["tile_low"].to_numpy() == table["tile_high"].to_numpy()
    tile_end = offsets[1:][row_indices(offsets)]
    active = np.arange(len(table))
    for gap in range(1, np.diff(offsets).max()):
        active = active[active + gap < tile_end[active]]
        left = active[is_single_block[active] | (block[active] != block[active + gap])]
        yield left, left + gap


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs, labelling each item with the minimum item in its set."""
    while (disconnected := labels[left] != labels[right]).any():
        left = left[disconnected]
        right = right[disconnected]
        roots = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


@materialized
def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each linked ``node`` and its connected ``component``, the minimum reachable node id.

    Each iteration contracts every node into a random neighbour, shrinking any graph by a roughly
    constant factor. Once the edge count is confirmed to be at most `links_per_task`, a single task
    labels the remaining graph. Intermediate results are written to the shared scratch directory
    and deleted at the end.
    """
    links = materialize(links.filter("src <> dst"))
    contractions = []
    while links.count() > links_per_task:
        endpoints = explode(array("src", "dst"))
        neighbours = links.withColumn("node", endpoints).withColumn("to", endpoints)
        leader = min_by("to", xxhash64("to", lit(len(contractions)))).alias("leader")
        contractions.append(materialize(neighbours.groupBy("node").agg(leader)))
        merged_df = links
        for key in ("src", "dst"):
            merged_df = merged_df.join(
                contractions[-1].withColumnRenamed("node", key), key
            )
            merged_df = merged_df.withColumn(key, col("leader")).drop("leader")
        merged_df = merged_df.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        links = replace_checkpoint(links, merged_df.filter("src <> dst").distinct())

    labels = links.coalesce(1).mapInArrow(_label_links, "node bigint, component bigint")
    for contraction in reversed(contractions):
        nodes = contraction.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        nodes = materialize(
            nodes.select("node", coalesce("component", "leader").alias("set"))
        )
        component_ids = nodes.groupBy("set").agg(F.min("node").alias("component"))
        labels = join_aggregates(nodes, component_ids, "set").drop("set")
    return labels


def _label_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, node_idx = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _spanning_forest(
    table: pa.Table, offsets: np.ndarray, matcher: Matcher
) -> pa.RecordBatch:
    """Build a spanning forest of the matches in a batch of tiles, skipping connected pairs."""
    nodes, node_idx = np.unique(table["known"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    is_match = matcher(table, offsets)
    tile_first_idx = node_idx[offsets[row_indices(offsets)]]
    for left, right in tile_pairs(table, offsets):
        disconnected = labels[node_idx[left]] != labels[node_idx[right]]
        left = left[disconnected]
        right = right[disconnected]
        if len(left):
            matched = is_match(left, right)
            labels = merge_labels(
                labels, node_idx[left[matched]], node_idx[right[matched]]
            )
        elif np.array_equal(labels[node_idx], labels[tile_first_idx]):
            break
    non_root = labels != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[non_root], "dst": nodes[labels[non_root]]})


def _assign_block(n_blocks: Column, seed: Column | int = 2) -> Column:
    return pmod(xxhash64(lit(seed), "node", "variant"), n_blocks)


def _tile_offsets(table: pa.Table) -> np.ndarray:
    return run_offsets(*(table[name].to_numpy() for name in TILE_KEY))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile crosses a batch boundary."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        last_tile_start = _tile_offsets(table)[-2]
        buffer = table[last_tile_start:].to_batches()
        if last_tile_start:
            yield table[:last_tile_start]
    if buffer:
        yield pa.Table.from_batches(buffer)
