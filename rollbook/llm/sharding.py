"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

Rows are sorted by group, and a cumulative sum gives each group a global byte offset. A shard may
end only at a group boundary. The minimum feasible capacity is found by binary search, filling
shards greedily for each candidate.

Group boundaries stay in a DataFrame. The search uses a coarse index of them and assumes that it can
split anywhere within an unresolved range. Any range it splits is refined and the search is
repeated. Once every cut is a real group boundary, the result matches the lower bound.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from rollbook.llm.frames import (
    sort_rows,
    with_global_offsets,
    with_partition_offsets,
    row_struct,
)
from rollbook.sources.scratch import materialize

CELLS_PER_SHARD = 256


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    order: Column,
    cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns to every row.

    Rows are ordered by `group` and then `order`, ascending with nulls last. Rows with the same
    `group`, including null, share a shard. The largest shard is minimal under these constraints.
    Shards are then balanced within that capacity, so one huge group does not leave the last shards
    empty. Tied and duplicate rows get adjacent slots. A `size` that is null or below 1 counts as 1.
    Existing ``shard`` and ``slot`` columns are replaced.

    Args:
        cells_per_shard: Maximum rows collected per shard by each group boundary query. Affects the
            number of queries, but not the capacity.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        row_struct(df, without=["shard", "slot"]),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        group.alias("group"),
        order.alias("order"),
    )
    offsets_df = materialize(
        with_partition_offsets(
            sort_rows(keyed_df, ["group", "order"]).drop("order"), "size"
        )
    )
    offsets_df = with_global_offsets(offsets_df, "size")
    groups_df = materialize(
        offsets_df.groupBy("group")
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
        )
        .drop("group")
    )
    cuts = _minimax_cuts(
        _GroupBoundaries(groups_df, cells_per_shard * n_shards), n_shards
    )
    offsets_df = offsets_df.withColumn(
        "shard", expr(_interval_index_sql(cuts, 0, n_shards))
    )
    first_positions = dict(offsets_df.groupBy("shard").agg(F.min("position")).collect())
    first_position = expr(
        f"array({', '.join(f'{first_positions.get(n, 0)}L' for n in range(n_shards))})[shard]"
    )
    return offsets_df.select(
        "row.*", "shard", (col("position") - first_position).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory `path`.

    File names and rows follow slot order. A large shard is written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class _GroupBoundaries:
    """An index of known group boundaries and the unresolved ranges that may contain more."""

    def __init__(self, groups: DataFrame, n_cells: int) -> None:
        self._groups, self._cells = groups, n_cells
        self.total: int = groups.agg(F.max("end")).first()[0] or 0
        self._ends = sorted({0, self.total})
        self._unmapped = {0: self.total} if self.total else {}

    def at_or_before(self, offset: int) -> int:
        """Return the last candidate cut point at or before `offset`."""
        boundary = self._ends[bisect_right(self._ends, offset) - 1]
        return offset if boundary in self._unmapped else boundary

    def at_or_after(self, offset: int) -> int:
        """Return the first candidate cut point at or after `offset`."""
        offset = min(max(offset, 0), self.total)
        if self.at_or_before(offset) == offset:
            return offset
        return self._ends[bisect_left(self._ends, offset)]

    def groups_over(self, size: float) -> list[tuple[int, int]]:
        """Return the start and end offsets of each known group larger than `size`."""
        return [
            (a, b)
            for a, b in pairwise(self._ends)
            if b - a > size and a not in self._unmapped
        ]

    def confirm(self, cuts: list[int]) -> bool:
        """Return whether all `cuts` are known boundaries, refining the range of any that is not."""
        preceding = (
            (cut, self._ends[bisect_right(self._ends, cut) - 1]) for cut in cuts
        )
        starts = sorted({boundary for cut, boundary in preceding if boundary != cut})
        if starts:
            self._map([(start, self._unmapped.pop(start)) for start in starts])
        return not starts

    def _map(self, ranges: list[tuple[int, int]]) -> None:
        starts, ends = zip(*ranges, strict=True)
        cells_per_range = max(2, self._cells // len(ranges))
        widths = [math.ceil((end - start) / cells_per_range) for start, end in ranges]
        low, high, width = (
            f"array({', '.join(f'{value}L' for value in values)})[stretch]"
            for values in (starts, ends, widths)
        )
        cell_stats = (
            self._groups.withColumn(
                "stretch", expr(_interval_index_sql(starts, 0, len(starts)))
            )
            .filter(f"start >= {low} AND start < {high}")
            .groupBy("stretch", expr(f"(start - {low}) div {width}"))
            .agg(F.min("start"), F.max("start"), F.max("end"), count("*"))
            .collect()
        )
        # A cell's last group may extend far beyond the cell, so record both its start and end.
        self._ends = sorted(set(self._ends).union(*(row[2:5] for row in cell_stats)))
        self._unmapped |= {
            first: last for _, _, first, last, _, n_groups in cell_stats if n_groups > 2
        }


def _minimax_cuts(boundaries: _GroupBoundaries, n_shards: int) -> list[int]:
    """Return the shard start offsets that minimize the largest shard."""
    capacity = 0
    while True:
        candidates = range(capacity, boundaries.total + 1)
        capacity += bisect_left(
            candidates,
            boundaries.total,
            key=lambda c: _greedy_cuts(boundaries, n_shards, c)[-1],
        )
        if not boundaries.confirm(_greedy_cuts(boundaries, n_shards, capacity)):
            continue
        cuts = _balanced_cuts(boundaries, n_shards, capacity)
        if boundaries.confirm(cuts):
            return cuts


def _greedy_cuts(
    boundaries: _GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return the shard boundaries from greedily filling each shard up to `capacity`."""
    cuts = [0]
    for _ in range(n_shards):
        cuts.append(boundaries.at_or_before(cuts[-1] + capacity))
    return cuts


def _balanced_cuts(
    boundaries: _GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return shard start offsets that split the remaining data as evenly as `capacity` allows."""
    # min_starts[n] is the lowest offset from which the remaining data fits in n shards.
    min_starts = [boundaries.total]
    for _ in range(n_shards - 1):
        min_starts.append(boundaries.at_or_after(min_starts[-1] - capacity))
    oversized_groups = boundaries.groups_over(boundaries.total / n_shards)
    cuts = [0]
    for n_remaining in range(n_shards, 1, -1):
        offset = cuts[-1]
        oversized_sizes = [
            end - start for start, end in oversized_groups if start >= offset
        ]
        target = offset + (boundaries.total - offset - sum(oversized_sizes)) // max(
            1, n_remaining - len(oversized_sizes)
        )
        nearest = min(
            boundaries.at_or_before(target),
            boundaries.at_or_after(target),
            key=lambda c: abs(c - target),
        )
        min_cut = max(min_starts[n_remaining - 1], boundaries.at_or_after(offset + 1))
        cuts.append(
            min(max(nearest, min_cut), boundaries.at_or_before(offset + capacity))
        )
    return cuts


def _interval_index_sql(starts: Sequence[int], low: int, high: int) -> str:
    """Build a SQL binary search for the index of the last of ``starts[low:high]`` <= ``start``."""
    if high - low == 1:
        return str(low)
    mid = (low + high) // 2
    left_sql = _interval_index_sql(starts, low, mid)
    right_sql = _interval_index_sql(starts, mid, high)
    return f"if(start < {starts[mid]}L, {left_sql}, {right_sql})"
