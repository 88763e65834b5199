"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import lengths_to_offsets

MAX_BROADCAST_ROWS = 1_000_000

PARTITION_OFFSET_SCHEMA = "part int, part_row bigint, part_start bigint"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    Expects a materialized table of fixed-width rows. Broadcasting avoids shuffling the text on the
    other side of the join. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def row_struct(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the columns of `df` into a ``row`` struct to avoid collisions with temporary columns."""
    columns = [name for name in df.columns if name.lower() not in without]
    return struct(
        *(col("`" + name.replace("`", "``") + "`") for name in columns)
    ).alias("row")


def uniform_draw(seed: int, *columns: str | Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed), *columns), lit(1 << 52)) / (1 << 52)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_rows(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort ascending, nulls last, breaking ties by partition id to spread hot keys across tasks."""
    sort_keys = [*map(asc_nulls_last, order_by), "_origin"]
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_keys)
        .drop("_origin")
    )


def add_batch_offsets(
    batches: Iterator[pa.RecordBatch], size: str
) -> Iterator[pa.RecordBatch]:
    """Append the `PARTITION_OFFSET_SCHEMA` columns to each batch.

    They hold the partition id, and the count and total `size` of the partition's preceding rows.
    """
    partition_id = TaskContext.get().partitionId()
    row_count = total_size = 0
    for batch in batches:
        offsets = total_size + lengths_to_offsets(batch[size].to_numpy())
        yield (
            batch.append_column(
                "part", pa.array(np.full(len(batch), partition_id, np.int32))
            )
            .append_column("part_row", pa.array(row_count + np.arange(len(batch))))
            .append_column("part_start", pa.array(offsets[:-1]))
        )
        row_count = row_count + len(batch)
        total_size = offsets[-1]


def with_partition_offsets(sorted_df: DataFrame, size: str) -> DataFrame:
    """Apply `add_batch_offsets` to each partition.

    Materialize the result before use: range partition boundaries are resampled on each evaluation.
    """
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL(PARTITION_OFFSET_SCHEMA)]
    )
    return sorted_df.mapInArrow(
        lambda batches: add_batch_offsets(batches, size), schema
    )


def with_global_offsets(df: DataFrame, size: str) -> DataFrame:
    """Convert materialized `PARTITION_OFFSET_SCHEMA` columns to global ``position`` and ``start``.

    Only one row per partition is collected to the driver, and the input rows are not shuffled.
    """
    partition_stats = df.groupBy("part").agg(count("*"), F.sum(size)).collect()
    partition_totals = np.zeros(
        (1 + max((part for part, _, _ in partition_stats), default=0), 2), np.int64
    )
    for part, *totals in partition_stats:
        partition_totals[part] = totals
    row_offset, size_offset = (
        expr(
            f"array({', '.join(f'{offset}L' for offset in lengths_to_offsets(totals))})[part]"
        )
        for totals in partition_totals.T
    )
    return df.withColumns(
        {
            "position": col("part_row") + row_offset,
            "start": col("part_start") + size_offset,
        }
    ).drop("part", "part_row", "part_start")
