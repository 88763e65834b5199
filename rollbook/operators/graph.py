"""Graph algorithms as iterative joins over an edge list with bigint columns ``src`` and ``dst``.

There is no depth limit. Intermediate state is checkpointed to the shared directory, so losing an
executor only requires recomputing the steps since the last checkpoint.

Algorithms that need a deterministic pseudorandom node order use ``xxhash64``, which is one-to-one
on 64-bit values and can therefore replace the id.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    xxhash64,
)

from rollbook.functions.numbers import or_zero, sum_or_zero
from rollbook.operators.frames import union_all
from rollbook.operators.merge import filter_matching_keys
from rollbook.operators.skew import join_aggregates
from rollbook.session import run_concurrently
from rollbook.sources.scratch import (
    discard,
    materialize,
    materialized,
    replace_checkpoint,
)

STEPS_PER_WRITE = 4

_ENDPOINT_COLUMNS = ("src", "dst")
_PATHS_PER_EDGE = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every ``src`` and ``dst`` connected by one or more edges.

    Each iteration extends the frontier (the longest known paths) with known paths of up to `stride`
    hops. While the frontier is small, the stride equals the depth covered, so the depth doubles and
    long chains converge quickly. When the frontier is large, the stride stops growing, since it
    would only produce duplicate paths.
    """
    paths = edges.select("src", "dst", lit(1).alias("hops"))
    max_frontier_size = _PATHS_PER_EDGE * edges.count()
    depth = stride = 1
    while True:
        frontier = paths.filter(col("hops") == depth).select(
            "src", col("dst").alias("via")
        )
        suffixes = paths.filter(col("hops") <= stride).withColumnRenamed("src", "via")
        extended = frontier.join(suffixes, "via").selectExpr(
            "src", "dst", f"hops + {depth} AS hops"
        )
        grouped = paths.unionByName(extended).groupBy("src", "dst")
        paths = replace_checkpoint(paths, grouped.agg(F.min("hops").alias("hops")))
        depth += stride
        frontier_size = paths.filter(col("hops") == depth).count()
        if frontier_size == 0:
            return paths
        if frontier_size <= max_frontier_size:
            stride = depth


@materialized
def reachable_avoiding(
    starts: DataFrame, edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    """Run breadth-first searches from multiple start nodes at once, skipping blocked nodes.

    Args:
        starts: The start ``node`` and any columns that identify the search.
        barriers: A blocked ``node`` and a subset of those identifying columns, which selects the
            searches it is blocked for.

    Returns:
        The nodes each search reaches over one or more edges, with the minimum number of ``hops``.
    """
    keys = starts.columns
    search_keys = [column for column in barriers.columns if column != "node"]
    out_edges = edges.select(col("src").alias("node"), "dst")

    def expand_frontier(frontier: DataFrame, blocked: DataFrame) -> DataFrame:
        neighbours = frontier.join(out_edges, "node").withColumns(
            {"node": col("dst"), "hops": col("hops") + 1}
        )
        return (
            neighbours.drop("dst")
            .join(blocked, blocked.columns, "left_anti")
            .distinct()
        )

    frontier = materialize(expand_frontier(starts.withColumn("hops", lit(0)), barriers))
    visited, blocked = [frontier], barriers.select("*")
    depth = 1
    while not frontier.isEmpty():
        # Most searches finish immediately, so drop their barriers to avoid shuffling them again.
        blocked = replace_checkpoint(
            blocked, filter_matching_keys(blocked, frontier, search_keys)
        )
        levels = []
        for _ in range(STEPS_PER_WRITE):
            frontier = expand_frontier(frontier, blocked)
            levels.append(frontier)
        depth += STEPS_PER_WRITE
        min_hops = union_all(levels).groupBy(keys).agg(F.min("hops").alias("hops"))
        visited.append(
            materialize(min_hops.join(union_all(visited), keys, "left_anti"))
        )
        frontier = visited[-1].filter(col("hops") == depth)
    return union_all(visited)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path length, as ``depth``, from each ``node`` with outgoing edges.

    The depth is null for a node that is on a cycle or can reach one.
    """
    one_hop = edges.selectExpr("src", "struct(1 AS hops) AS best")
    # Each node's depth is capped at max_hops. Finite depths are contiguous, so once no node is at
    # max_hops - 1, the nodes at max_hops must have infinite depth.
    for max_hops, depths in _propagate_best(one_hop, edges, F.max):
        if depths.filter(col("best.hops") == max_hops - 1).isEmpty():
            break
    return depths.selectExpr("src AS node", f"nullif(best.hops, {max_hops}) AS depth")


@materialized
def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with the ``label`` of its strongly connected component.

    Each iteration finds every node's minimum descendant and ancestor labels. If they are equal, the
    node is on a cycle through that label. Nodes in a component always share both labels, so only
    edges whose endpoints match are kept for the next iteration. State is bounded by the graph size.
    """
    components = []
    while True:
        labels = _min_reachable_labels(edges)
        is_resolved = col("ahead") == col("behind")
        components.append(
            labels.filter(is_resolved).select("node", col("ahead").alias("label"))
        )
        sources, targets = (
            labels.filter(~is_resolved).withColumnRenamed("node", endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        )
        matched = join_aggregates(
            join_aggregates(edges, sources, "src"), targets, targets.columns
        )
        edges = materialize(matched.select(*_ENDPOINT_COLUMNS))
        if edges.isEmpty():
            return union_all(components)


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum hashed descendant id (``ahead``) and ancestor id (``behind``)."""
    bidirectional = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    one_hop = bidirectional.selectExpr(
        "forward", "src", "struct(xxhash64(dst) label, 1 hops) AS best"
    )
    for max_hops, labels in _propagate_best(one_hop, bidirectional, F.min):
        if labels.filter(col("best.hops") == max_hops).isEmpty():
            break
    return labels.groupBy(col("src").alias("node")).agg(
        F.min(when(col("forward"), col("best.label"))).alias("ahead"),
        F.min(when(~col("forward"), col("best.label"))).alias("behind"),
    )


def _propagate_best(
    values: DataFrame, walks: DataFrame, agg_func: Callable[[str], Column]
) -> Iterator[tuple[int, DataFrame]]:
    """Propagate the ``best`` struct backwards along walks, adding their length to its ``hops``.

    `values` holds the one-hop values for each ``src``, and `walks` the edges. Each iteration yields
    the hops covered so far and each node's `agg_func` result within that distance. Walk length is
    doubled whenever the number of walks stays small, so long chains need only a few iterations.
    """

    def select_best(messages: DataFrame) -> DataFrame:
        return messages.groupBy(messages.drop("best").columns).agg(
            agg_func("best").alias("best")
        )

    max_walks = _PATHS_PER_EDGE * walks.count()
    values = select_best(values)
    walks = walks.select("*")
    max_hops = stride = 1
    while True:
        extended = col("best").withField("hops", col("best.hops") + stride)
        messages = values.unionByName(
            _prepend_walks(walks, values).withColumn("best", extended)
        )
        previous_values = values
        values, doubled_walks = run_concurrently(
            walks.sparkSession,
            [
                partial(materialize, select_best(messages)),
                partial(_double_walks, walks, at_most=max_walks),
            ],
        )
        discard(previous_values)
        max_hops += stride
        if doubled_walks is not None:
            discard(walks)
            walks, stride = doubled_walks, 2 * stride
        yield max_hops, values


def _double_walks(walks: DataFrame, at_most: int) -> DataFrame | None:
    """Return walks of twice the length, or None if the self-join would exceed `at_most` rows."""
    endpoints = walks.selectExpr(
        "*", "stack(2, dst, true, src, false) AS (via, arrives)"
    )
    pair_count = count_if("arrives") * count_if(~col("arrives"))
    per_node = endpoints.groupBy(_walk_join_keys(walks)).agg(pair_count.alias("ways"))
    if per_node.agg(sum_or_zero("ways")).first()[0] > at_most:
        return None
    return materialize(_prepend_walks(walks, walks).distinct())


def _prepend_walks(walks: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row to the walks ending at its ``src``, replacing ``src`` with the walk's start."""
    incoming = walks.withColumnRenamed("dst", "via")
    outgoing = df.withColumnRenamed("src", "via")
    return join_aggregates(incoming, outgoing, _walk_join_keys(walks)).drop("via")


def _walk_join_keys(walks: DataFrame) -> list[str]:
    """Return the join keys: non-endpoint columns, which identify separate graphs, and ``via``."""
    return [*walks.drop(*_ENDPOINT_COLUMNS).columns, "via"]


@materialized
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a connected component ``label`` to each ``node`` in `nodes`, ignoring edge direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every
    node with the minimum hash of itself and its neighbours. This merges a constant fraction of the
    nodes, so the number of iterations is logarithmic in the graph size, regardless of topology.
    """
    mappings = []
    active_edges = edges.filter("src <> dst").select("src", "dst")
    while not active_edges.isEmpty():
        bidirectional = active_edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (old, neighbour)"
        )
        min_hash = least(xxhash64("old"), F.min(xxhash64("neighbour")))
        mapping = materialize(bidirectional.groupBy("old").agg(min_hash.alias("new")))
        mappings.append(mapping)
        contracted = active_edges
        for endpoint in _ENDPOINT_COLUMNS:
            contracted = contracted.join(
                mapping.withColumnRenamed("old", endpoint), endpoint
            )
            contracted = contracted.withColumn(endpoint, col("new")).drop("new")
        contracted = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        active_edges = replace_checkpoint(
            active_edges, contracted.filter("src <> dst").distinct()
        )

    # Compose the mappings, smallest first. A label missing from later iterations is still hashed
    # once per iteration, like all other labels, to avoid collisions between finished components.
    steps = [nodes.withColumn("new", col("node")), *mappings]
    labelled = steps.pop().withColumnRenamed("new", "label")
    fallback_label = col("new")
    for step in reversed(steps):
        fallback_label = xxhash64(fallback_label)
        labelled = (
            join_aggregates(
                step, labelled.withColumnRenamed("old", "new"), "new", "left"
            )
            .withColumn("label", coalesce("label", fallback_label))
            .drop("new")
        )
    return labelled


def propagate_scores(
    weights: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Add an unnormalised personalised PageRank ``score`` to each ``node`` and ``weight`` row.

    Scores start at the weights. In each iteration a node keeps ``1 - damping`` of its weight and
    receives `damping` of its predecessors' scores, each split evenly over its outgoing edges.
    """
    out_degrees = edges.groupBy("src").agg(count("*").alias("fan_out"))
    src_weights = weights.select(col("node").alias("src"), "weight")
    out_edges = materialize(
        join_aggregates(edges, out_degrees.join(src_weights, "src"), "src")
    )
    score = (1 - damping) * col("weight") + damping * or_zero("inflow")

    inflows = checkpoint = weights.select(
        "node", col("weight").cast("double").alias("inflow")
    )
    for iteration in range(1, iterations + 1):
        inflows = (
            join_aggregates(
                out_edges, inflows.withColumnRenamed("node", "src"), "src", "left"
            )
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(score / col("fan_out")).alias("inflow"))
        )
        if iteration % STEPS_PER_WRITE == 0:
            inflows = checkpoint = replace_checkpoint(checkpoint, inflows)
    return (
        weights.join(inflows, "node", "left").withColumn("score", score).drop("inflow")
    )
