"""Consecutive row numbering without sorting a whole table or large group in a single task.

``row_number`` over a window sorts each window partition in a single task. This module instead
range-partitions the rows on the full sort key. Each partition numbers its own rows, offset by the
total row count of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from rollbook.operators.skew import join_aggregates, repartition_by_row_count
from rollbook.sources.scratch import materialize

Order = Sequence[str | Column]

HOT_GROUP_ROWS = 20_000


def number_rows(rows: DataFrame, order: Order, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers from `start` as the bigint column `name`.

    Column names in `order` sort ascending with nulls last. The order must have no ties, or the
    numbers of tied rows depend on the physical layout of the input.
    """
    sort_key = _sort_key(order)
    # Range boundaries are resampled on every evaluation, so materialize to keep partitions stable.
    partitioned = materialize(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_number = start
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_row_id
        next_number += row_count
    offset_expr = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")
    return partitioned.withColumn(name, col("_place") + offset_expr).drop(
        "_part", "_place"
    )


def number_within(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    hot_above: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Number the rows of each group from 1. The group columns must not contain nulls.

    Groups with more than `hot_above` rows are distributed across tasks. The rest are known to be
    small, so they use a cheaper window function in tasks of bounded size.
    """
    keys = list(group)
    rows = materialize(rows)
    hot_keys = rows.groupBy(keys).count().filter(col("count") > hot_above)
    row_num = (
        row_number()
        .over(Window.partitionBy(keys).orderBy(_sort_key(order)))
        .cast("bigint")
    )
    row_count = rows.count()
    if row_count <= hot_above or hot_keys.isEmpty():
        return repartition_by_row_count(rows, keys, row_count).withColumn(name, row_num)
    hot_keys = materialize(hot_keys)
    hot_rows = number_rows(
        rows.join(hot_keys, keys, "left_semi"), [*keys, *order], name
    )
    windowed = repartition_by_row_count(
        rows.join(hot_keys, keys, "left_anti"), keys, row_count
    ).withColumn(name, row_num)
    return windowed.unionByName(renumber_within_groups(hot_rows, keys, name)).select(
        *rows.columns, name
    )


def renumber_within_groups(
    numbered: DataFrame, group: Sequence[str], name: str
) -> DataFrame:
    """Convert global row numbers, contiguous within each group, to start from 1 per group."""
    group_starts = numbered.groupBy(*group).agg(F.min(name).alias("_first"))
    return (
        join_aggregates(numbered, group_starts, group)
        .withColumn(name, col(name) - col("_first") + 1)
        .drop("_first")
    )


def count_earlier(
    rows: DataFrame, group: Sequence[str], index: str, order: Order, name: str
) -> DataFrame:
    """Add the number of rows in the group that precede each row by both `index` and `order`.

    `index` must number each group from 1, and `order` must have no ties. As in merge sort, each
    group is split into runs of 1, 2, 4... indexes. For a row in the second half of a run, the count
    of preceding rows from the first half is its rank in the run minus its rank in its own half.
    """
    keys = list(group)
    heights = rows.groupBy(keys).agg(length(F.bin(F.max(index) - 1)).alias("_height"))
    runs = (
        join_aggregates(rows, heights, keys)
        .withColumn("_level", explode(sequence(lit(0), "_height")))
        .withColumn("_run", expr(f"shiftright({index} - 1, _level)"))
    )
    sign_sql = f"(shiftright(2 * ({index} - 1), _level) & 1) - (_run & 1)"
    counts = (
        number_within(runs, [*keys, "_level", "_run"], order, "_rank")
        .groupBy(*keys, index)
        .agg(expr(f"sum(_rank * ({sign_sql}))").alias(name))
    )
    return rows.join(counts, [*keys, index])


def with_offset_row(
    numbered: DataFrame,
    row_num_col: str,
    offset: int,
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Add `columns` from the row `offset` positions ahead as a struct, or null if there is none.

    Implements ``lag`` or ``lead`` as a self-join on the row number to avoid skew from hot groups.
    """
    offset_rows = numbered.select(
        (col(row_num_col) - offset).alias(row_num_col), struct(*columns).alias(name)
    )
    return numbered.join(offset_rows, row_num_col, "left")


def _sort_key(order: Order) -> list[Column]:
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order]
