"""Frequent itemset mining and set similarity search."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, desc, expr, lit, when

from rollbook.operators.frames import suffix_columns, union_all
from rollbook.operators.skew import (
    join_aggregates,
    repartition_by_row_count,
    portioned_join,
    tiled_join,
)
from rollbook.sources.scratch import materialize, replace_checkpoint

MAX_FALSE_NEGATIVE_RATE = 0.005

_BITS = 31


def find_frequent_itemsets(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_support: int
) -> DataFrame:
    """Find itemsets of size two or three that occur in at least `min_support` baskets (Apriori).

    `df` must be unique on basket and item. Only frequent items are paired, and a triple is only
    generated from two frequent pairs in the same basket that share their first item.

    The largest baskets are excluded from the self-joins. There are fewer than `min_support` of
    them, so every frequent itemset also occurs in another basket. Each item has a bitmask of the
    large baskets containing it, and the bits shared by an itemset are counted towards its support.

    Returns:
        ``item_1`` < ``item_2`` < ``item_3`` (null for pairs), and ``support``.
    """

    def filter_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        support = count("*") + bit_count(F.max("giants"))
        counts = occurrences.groupBy(*item_cols).agg(support.alias("support"))
        return counts.filter(col("support") >= min_support)

    def extend_itemsets(
        occurrences: DataFrame, prefix: Sequence[str], last_col: str, new_col: str
    ) -> DataFrame:
        right = occurrences.withColumnsRenamed(
            {last_col: new_col, "giants": "their_giants"}
        )
        return (
            tiled_join(occurrences, right, [*basket_cols, *prefix])
            .filter(col(last_col) < col(new_col))
            .selectExpr(
                *basket_cols,
                *prefix,
                last_col,
                new_col,
                "giants & their_giants AS giants",
            )
        )

    bitmask = _large_basket_bitmask(df, basket_cols, min(min_support - 1, _BITS))
    items = df.select(*basket_cols, col(item_col).alias("item_1"), bitmask.alias("bit"))
    frequent_items = (
        items.groupBy("item_1")
        .agg(bit_or("bit").alias("giants"), count("*").alias("support"))
        .filter(col("support") >= min_support)
        .drop("support")
    )
    pruned_items = materialize(
        join_aggregates(items.filter("bit = 0").drop("bit"), frequent_items, "item_1")
    )
    pair_cols = ["item_1", "item_2"]
    candidate_pairs = extend_itemsets(pruned_items, [], *pair_cols)
    pairs = materialize(filter_frequent(candidate_pairs, *pair_cols))
    pruned_pairs = materialize(candidate_pairs.join(pairs, pair_cols, "left_semi"))
    triples = filter_frequent(
        extend_itemsets(pruned_pairs, ["item_1"], "item_2", "item_3"),
        *pair_cols,
        "item_3",
    )
    return union_all([triples, pairs])


def _large_basket_bitmask(
    df: DataFrame, basket_cols: Sequence[str], top_n: int
) -> Column:
    """Return a bitmask with a distinct bit for each of the `top_n` largest baskets, otherwise 0."""
    largest = (
        df.groupBy(*basket_cols)
        .count()
        .orderBy(desc("count"), *basket_cols)
        .take(top_n)
    )
    bitmask = lit(0)
    for position, basket in enumerate(largest):
        in_basket = reduce(
            and_, (col(column) == basket[column] for column in basket_cols)
        )
        bitmask = when(in_basket, 1 << position).otherwise(bitmask)
    return bitmask


def find_similar_pairs(
    df: DataFrame, owner_col: str, member_col: str, threshold: float
) -> DataFrame:
    """Find pairs of owners whose member sets have a Jaccard similarity of at least `threshold`.

    Candidates come from MinHash LSH bands, which avoids pairing all owners that share a member.
    The band count limits the false negative rate to `MAX_FALSE_NEGATIVE_RATE`. The exact
    similarity is then computed for each candidate.

    Returns:
        ``owner_1`` < ``owner_2``, their ``shared`` member count and their ``similarity``.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    raw_members = materialize(
        df.selectExpr(f"{owner_col} AS owner", f"{member_col} AS member")
    )
    row_count = raw_members.count()
    # Range-partition by owner so each task holds the large signatures of only a few owners.
    partitioned = repartition_by_row_count(
        raw_members, raw_members.columns, row_count, ranged=True
    )
    members = replace_checkpoint(raw_members, partitioned.distinct())
    candidates = materialize(_find_candidate_pairs(members, threshold))
    # Side 1 is the smaller set, so its size bounds the cost of verifying a pair.
    row_count += candidates.agg(F.sum("size_1")).first()[0] or 0
    left = candidates.join(members.withColumnRenamed("owner", "owner_1"), "owner_1")
    right = members.withColumnRenamed("owner", "owner_2")
    intersection_sizes = (
        portioned_join(left, right, right.columns, row_count, "left_semi")
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared"))
    )
    return intersection_sizes.selectExpr(
        "least(owner_1, owner_2) AS owner_1",
        "greatest(owner_1, owner_2) AS owner_2",
        "shared",
        "shared / (size_1 + size_2 - shared) AS similarity",
    ).filter(col("similarity") >= threshold)


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find pairs that match on both hashes of any band and whose size ratio meets `threshold`."""
    num_bands = math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**2)
    )
    buckets_sql = ", ".join(
        f"xxhash64(min(xxhash64({2 * band}, member)), min(xxhash64({2 * band + 1}, member)))"
        for band in range(num_bands)
    )
    signatures = members.groupBy("owner").agg(
        count("*").alias("size"), expr(f"array({buckets_sql}) AS buckets")
    )
    bucketed = materialize(
        signatures.selectExpr("owner", "size", "explode(buckets) AS bucket")
    )
    left, right = (
        suffix_columns(bucketed, suffix, keep=["bucket"]) for suffix in ("_1", "_2")
    )
    return (
        tiled_join(left, right, ["bucket"])
        .filter("size_1 < size_2 OR (size_1 = size_2 AND owner_1 < owner_2)")
        .filter(col("size_1") / col("size_2") >= threshold)
        .drop("bucket")
        .distinct()
    )
