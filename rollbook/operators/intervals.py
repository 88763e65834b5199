"""Interval and range joins implemented as bucketed equi-joins, so only nearby rows are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
)

from rollbook.functions.numbers import or_zero, integer_divide
from rollbook.operators.frames import suffix_columns
from rollbook.operators.numbering import number_rows
from rollbook.operators.skew import join_aggregates, tiled_join, plan_untiled_join

SLOT_SECONDS = 3600

# Ids are bucketed by dropping this many low bits. Each scale is 64 times coarser than the last.
_SCALES = range(6, 61, 6)
_BUCKETS_PER_RANGE = 64


def overlap_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join rows with equal keys where each ``start_time`` is before the other's ``end_time``.

    Adjacent intervals don't overlap. Non-key columns get the suffixes ``_1`` and ``_2``.

    Each interval is exploded into the hourly slots it covers, and a pair is emitted only in the
    slot where the later one starts. Empty or reversed intervals use their start slot, which any
    overlapping interval must cover. Skewed slots are split into tiles.
    """
    join_keys = [*on, "_slot"]
    first_slot = integer_divide(col("start_time"), SLOT_SECONDS)
    last_slot = integer_divide(
        greatest("start_time", col("end_time") - 1), SLOT_SECONDS
    )
    slots = explode(sequence(first_slot, last_slot))
    # Counting by key is much cheaper than by slot, and is usually enough to pick a join strategy.
    join_func = plan_untiled_join(left, right, on) or tiled_join
    left = suffix_columns(left.withColumn("_slot", slots), "_1", keep=join_keys)
    right = suffix_columns(right.withColumn("_slot", slots), "_2", keep=join_keys)
    return (
        join_func(left, right, join_keys)
        .filter("start_time_1 < end_time_2 AND start_time_2 < end_time_1")
        .filter(f"_slot = greatest(start_time_1, start_time_2) div {SLOT_SECONDS}")
        .drop("_slot")
    )


def range_join(
    ranges: DataFrame, low: str, high: str, points: DataFrame, point: str
) -> DataFrame:
    """Join each range to the points between `low` and `high`, inclusive.

    Each range is exploded into at most 65 buckets, at the finest scale that fits, and each point
    into one bucket per scale in use. The cost of a range is therefore bounded by the points in and
    near it, regardless of its width. Skewed buckets are split into tiles. Ranges with null or
    reversed bounds match nothing.
    """
    scale_cases = " ".join(
        f"WHEN shiftright({high}, {bits}) - shiftright({low}, {bits}) <= {_BUCKETS_PER_RANGE} "
        f"THEN {bits}"
        for bits in _SCALES
    )
    scaled_ranges = ranges.filter(col(low) <= col(high)).withColumn(
        "_scale", expr(f"CASE {scale_cases} END")
    )
    scales_in_use = scaled_ranges.agg(collect_set("_scale")).first()[0]
    range_buckets = scaled_ranges.selectExpr(
        "*",
        f"explode(sequence(shiftright({low}, _scale), shiftright({high}, _scale))) AS _bucket",
    )
    point_buckets = points.withColumn(
        "_scale", explode(lit(sorted(scales_in_use)).cast("array<int>"))
    ).withColumn("_bucket", expr(f"shiftright({point}, _scale)"))
    return (
        tiled_join(range_buckets, point_buckets, ["_scale", "_bucket"])
        .filter(col(point).between(col(low), col(high)))
        .drop("_scale", "_bucket")
    )


def count_in_ranges(
    ranges: DataFrame,
    low: str,
    high: str,
    points: DataFrame,
    point: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the number of points that `range_join` would match to each range.

    The pairs are never generated. The number of points before a bound is its rank among points
    and bounds combined, minus its rank among the bounds alone.
    """
    bounds = ranges.filter(col(low) <= col(high)).select(low, high).distinct()
    endpoints = bounds.selectExpr(
        "*", f"stack(2, {low}, -1, {high}, 1) AS (_value, _sign)"
    )
    order = ["_value", "_sign", low, high]
    sweep_events = number_rows(endpoints, order, "_marks").unionByName(
        points.selectExpr(f"{point} AS _value", "0 AS _sign").dropna(),
        allowMissingColumns=True,
    )
    counts = (
        number_rows(sweep_events, order, "_all")
        .filter("_sign <> 0")
        .groupBy(low, high)
        .agg(expr("sum(_sign * (_all - _marks))").alias(output_col))
    )
    return join_aggregates(ranges, counts, [low, high], "left").withColumn(
        output_col, or_zero(output_col)
    )


def assign_interval_groups(
    intervals: DataFrame, group: Sequence[str], start: str, end: str
) -> DataFrame:
    """Assign a ``run`` id to each chain of overlapping or adjacent intervals within a group.

    Each group is sorted in a single task, so pre-aggregate to one row per start on a bounded grid.
    """
    window = Window.partitionBy(*group).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", col(start) > previous_max_end)
        .withColumn("run", count_if("_opens").over(window))
        .drop("_opens")
    )
