"""Skew-aware joins and row expansion that distribute a hot key across many tasks."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from rollbook.sources.scratch import materialize

ROWS_PER_TILE = 256
COPIES_PER_BLOCK = 100_000
ROWS_PER_TASK = 500_000

_TILE_ASPECT = 8


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a DataFrame aggregated by the join key.

    A plain join would reuse the aggregation's partitioning, which prevents adaptive query execution
    (AQE) from splitting a hot key. Wrapping the keys of `agg_df` in an equivalent expression forces
    a separate shuffle for the join. A small `agg_df` is still broadcast instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    select_exprs = (
        f"greatest({c}, {c}) AS {c}" if c in keys else c for c in agg_df.columns
    )
    return df.join(agg_df.selectExpr(*select_exprs), keys, how)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], size: int, ranged: bool = False
) -> DataFrame:
    """Repartition about `size` rows by `keys`, targeting at most `ROWS_PER_TASK` per partition.

    Spark sizes tasks by compressed bytes and runs a partial aggregation before the shuffle. When
    most groups are small, a task therefore holds millions of groups for little benefit. A grouping,
    window or join that includes `keys` reuses these partitions instead, with no further shuffle.
    Rows with the same key share a partition, so `keys` must have high cardinality. Set `ranged` to
    use range partitioning, which keeps adjacent keys together.
    """
    if size <= ROWS_PER_TASK:
        return df
    num_partitions = max(
        math.ceil(size / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    return (df.repartitionByRange if ranged else df.repartition)(num_partitions, *keys)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `ids`, which must be narrow, distinct and cheap to count.

    Once `ids` exceeds the broadcast threshold, a plain join sorts all rows, however few match. This
    uses a hash join to avoid the sort. Up to `ROWS_PER_TASK` ids are broadcast. Larger sets are
    shuffled, and AQE splits hot keys, unless there are enough ids to need
    `repartition_by_row_count`.
    """
    keys, id_count = ids.columns, ids.count()
    if id_count <= ROWS_PER_TASK:
        return df.join(broadcast(ids), keys, "left_semi")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if id_count > ROWS_PER_TASK * num_partitions:
        df = repartition_by_row_count(df, keys, id_count)
        ids = repartition_by_row_count(ids, keys, id_count)
    # Use an inner join because Spark would push a semi join below the repartition.
    return df.join(ids.hint("shuffle_hash"), keys)


def find_hot_keys(df: DataFrame, column: str, share: float = 0.01) -> list:
    """Return up to ``1 / share`` values of `column`, including all with frequency above `share`."""
    frequent_values = df.dropna(subset=column).freqItems([column], share).first()[0]
    return sorted(frequent_values)


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: str,
    salts: int = 256,
) -> DataFrame:
    """Left join to `lookup_df`, salting null keys and `hot_keys` with a hash of `spread_by`.

    Intended for stateful streaming queries, where AQE does not handle join skew.
    """
    is_hot = col(key).isin(list(hot_keys)) | isnull(key)
    salt = when(is_hot, pmod(F.hash(spread_by), lit(salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn("_salt", all_salts)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles for separate tasks.

    AQE detects skew from a task's input size, so it misses keys with few input rows but very many
    output rows. Both sides of such a key are hashed into buckets, and each tile pairs a bucket of
    about `rows_per_tile` left rows with a somewhat larger bucket of right rows.
    """
    keys = list(on)
    if join_fn := plan_untiled_join(left, right, keys, rows_per_tile):
        return join_fn(left, right, keys)
    skewed_keys = materialize(find_skewed_keys(left, right, keys, rows_per_tile))
    tile_keys = [*keys, "_rows", "_columns"]

    def assign_tiles(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        grid_df = df.join(skewed_keys, keys, "left").fillna(
            1, [hashed_col, replicated_col]
        )
        return _repartition_fixed(
            grid_df.select(
                *df.columns,
                pmod(F.hash(*df.columns), col(hashed_col)).alias(hashed_col),
                explode(sequence(lit(0), col(replicated_col) - 1)).alias(
                    replicated_col
                ),
            ),
            tile_keys,
        )

    joined_df = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), tile_keys
    )
    return joined_df.drop("_rows", "_columns")


def plan_untiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame] | None:
    """Return an inner join function sized for these inputs, or None if a key needs tiling.

    The function can join by `on` or by finer-grained keys. It repartitions by row count unless a
    single key exceeds `ROWS_PER_TASK` rows, in which case the skew is left to AQE.
    """
    max_pairs, max_key_rows, total_rows = (
        _count_rows_per_key(left, right, on)
        .selectExpr(
            "max(double(_left) * _right)", "max(_left + _right)", "sum(_left + _right)"
        )
        .first()
    )
    if total_rows and max_pairs > rows_per_tile**2:
        return None
    if not total_rows or max_key_rows > ROWS_PER_TASK:
        return DataFrame.join
    return partial(portioned_join, size=total_rows)


def portioned_join(
    left: DataFrame, right: DataFrame, keys: list[str], size: int, how: str = "inner"
) -> DataFrame:
    """Co-partition both sides, `size` rows in total, and join them on high-cardinality `keys`."""
    return repartition_by_row_count(left, keys, size).join(
        repartition_by_row_count(right, keys, size), keys, how
    )


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return join keys with over `rows_per_tile` squared row pairs, with their tile grid sizes."""
    left_ratio = col("_left") / rows_per_tile
    right_ratio = col("_right") / rows_per_tile
    return (
        _count_rows_per_key(left, right, on)
        .filter(left_ratio * right_ratio > 1)
        .select(
            *on,
            ceil(left_ratio).alias("_rows"),
            ceil(right_ratio / _TILE_ASPECT).alias("_columns"),
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str, index: str, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in the column `index`.

    Each row's copies are generated in blocks that are distributed across tasks.
    """
    last_index = col(count_col) - 1
    blocks = df.filter(last_index >= 0).withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(copies_per_block)))
    )
    block_indices = sequence(
        "_first", least(col("_first") + copies_per_block - 1, last_index)
    )
    return (
        _repartition_fixed(blocks, blocks.columns)
        .withColumn(index, explode(block_indices))
        .drop("_first")
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count each side's rows per non-null join key, as ``_left`` and ``_right``."""
    if left is right:
        counts = (
            left.groupBy(*on)
            .count()
            .selectExpr(*on, "count AS _left", "count AS _right")
        )
    else:
        tagged_keys = left.selectExpr(*on, "true AS _is_left").union(
            right.selectExpr(*on, "false")
        )
        counts = tagged_keys.groupBy(*on).agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
    return counts.dropna()


def _repartition_fixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit partition count so that AQE won't coalesce small partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)
