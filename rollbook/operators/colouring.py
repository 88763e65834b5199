"""Graph colouring, where nodes that share a group must have different colours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull

from rollbook.operators.frames import suffix_columns, union_all
from rollbook.operators.graph import STEPS_PER_WRITE
from rollbook.operators.numbering import number_rows
from rollbook.operators.skew import join_aggregates, tiled_join
from rollbook.sources.scratch import materialize, materialized, replace_checkpoint

_ASSIGNMENT_COLUMNS = ["node", "colour", "settled"]


@materialized
def greedy_colouring(rows: DataFrame, group: str, node: str) -> DataFrame:
    """Assign each node the smallest positive ``colour`` not used by a higher-priority neighbour.

    The largest group (the core) forms a clique, so its nodes are coloured sequentially and take
    priority over all others. That group is never self-joined, regardless of its size.

    Returns:
        Each ``node`` that has a neighbour, with its ``degree`` and ``colour``.
    """
    members = materialize(
        rows.selectExpr(f"{group} AS group", f"{node} AS node").distinct()
    )
    group_sizes = members.groupBy("group").count()
    core_group, core_size = group_sizes.orderBy(desc("count"), "group").first() or (
        None,
        0,
    )
    in_core = col("group") == core_group
    core_colours = number_rows(
        members.filter(in_core).select("node"), ["node"], "fixed"
    )

    other_members = members.filter(~in_core).join(core_colours, "node", "left")
    left, right = (
        suffix_columns(other_members, suffix, keep=["group"])
        for suffix in ("", "_other")
    )
    edges = materialize(
        tiled_join(left, right, ["group"])
        .filter("node <> node_other AND (fixed IS NULL OR fixed_other IS NULL)")
        .drop("group")
        .distinct()
    )
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("links")))
    return (
        degrees.join(
            _colour_non_core_nodes(edges.filter(isnull("fixed")), degrees),
            "node",
            "left",
        )
        .join(core_colours, "node", "full")
        .selectExpr(
            "node",
            f"coalesce(links, 0) + IF(fixed IS NULL, 0, {core_size - 1}) AS degree",
            "int(coalesce(fixed, colour, 1)) AS colour",
        )
    )


def _colour_non_core_nodes(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Colour the non-core nodes that have a higher-priority neighbour.

    Priority is by floor(log2(degree)) and then by hash, which keeps dependency chains short. Nodes
    are recoloured at every iteration until convergence, which gives the same result as sequential
    greedy colouring. A node is ``settled`` once all its higher-priority neighbours are. It is then
    pruned from the iteration along with its edges, and its dependents retain only its colour.
    """
    ranks = degrees.selectExpr(
        "node", "struct(floor(log2(links)), xxhash64(node)) AS rank"
    )
    dependencies = materialize(
        edges.join(ranks, "node")
        .join(suffix_columns(ranks, "_other", keep=[]), "node_other")
        .filter("fixed_other IS NOT NULL OR rank < rank_other")
        .select("node", "node_other", "fixed_other")
    )

    colours = dependencies.selectExpr(
        "node", "1 AS colour", "false AS settled"
    ).distinct()
    while True:
        updated = previous = colours.filter("NOT settled").select(_ASSIGNMENT_COLUMNS)
        for _ in range(STEPS_PER_WRITE):
            updated = _choose_min_free_colour(dependencies, updated)
        updated = updated.join(previous.selectExpr("node", "colour AS before"), "node")
        colours = replace_checkpoint(
            colours,
            union_all([colours.filter("settled").select(_ASSIGNMENT_COLUMNS), updated]),
        )
        if (
            colours.filter("colour <> before").isEmpty()
            or colours.filter("NOT settled").isEmpty()
        ):
            return colours.select("node", "colour")
        settled = colours.filter("settled").select("node", "colour")
        dependencies = replace_checkpoint(
            dependencies,
            dependencies.join(settled, "node", "left_anti")
            .join(settled.toDF("node_other", "colour"), "node_other", "left")
            .withColumn("fixed_other", coalesce("fixed_other", "colour"))
            .withColumn("node_other", expr("IF(fixed_other IS NULL, node_other, node)"))
            .drop("colour")
            .distinct(),
        )


def _choose_min_free_colour(dependencies: DataFrame, colours: DataFrame) -> DataFrame:
    """Return each node's smallest available colour.

    A higher-priority neighbour that has no fixed colour and is not in `colours` defaults to 1.
    """
    min_free_colour = expr(
        "array_min(array_except(sequence(1, size(taken) + 1), taken))"
    )
    return (
        join_aggregates(
            dependencies,
            colours.withColumnRenamed("node", "node_other"),
            "node_other",
            "left",
        )
        .groupBy("node")
        .agg(
            expr("collect_set(int(coalesce(fixed_other, colour, 1))) AS taken"),
            expr(
                "bool_and(fixed_other IS NOT NULL OR settled IS NOT FALSE) AS settled"
            ),
        )
        .withColumn("colour", min_free_colour)
        .select(_ASSIGNMENT_COLUMNS)
    )
