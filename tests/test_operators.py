"""Check the generic operators against pure Python implementations on small random datasets."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from rollbook.operators.frames import with_defaults
from rollbook.operators.intervals import count_in_ranges, overlap_join, range_join
from rollbook.operators.itemsets import find_frequent_itemsets, find_similar_pairs
from rollbook.operators.merge import DuplicateKeyError, get_rows_to_insert, upsert
from rollbook.operators.numbering import count_earlier, number_rows, number_within
from rollbook.operators.skew import (
    find_hot_keys,
    repeat_rows,
    salted_left_join,
    tiled_join,
)
from tests.awkward import LONG_MAX, LONG_MIN, TIMES
from tests.support import settings, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


def test_row_numbers_are_consecutive_across_partitions_with_nulls_last(spark, rng):
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), n) for n in rng.sample(range(999), 300)]
    df = spark.createDataFrame(rows, "k int, n int")
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 9, -row[1]))
    numbered_df = number_rows(df, ["k", desc("n")], "id", start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df.select("id", "k", "n")) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=10)
    ]


@pytest.mark.parametrize("hot_above", [0, 50, 1000])
def test_row_numbers_restart_per_group_regardless_of_skew(spark, rng, hot_above):
    rows = [
        (rng.choice([1, 2, 2, 2, 2, 2, 3, 4]), n) for n in rng.sample(range(999), 200)
    ]
    df = spark.createDataFrame(rows, "k int, n int")
    assert collect_sorted_rows(number_within(df, ["k"], ["n"], "place", hot_above)) == [
        (*row, row_number)
        for _, group in groupby(sorted(rows), lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    ]


def test_overlap_join_finds_each_pair_once_even_for_reversed_intervals(spark, rng):
    rows = [(n, rng.choice([None, 1, 2]), *rng.choices(TIMES, k=2)) for n in range(120)]
    df = spark.createDataFrame(rows, "id int, day int, start_time int, end_time int")
    assert collect_sorted_rows(
        overlap_join(df, df, ["day"]).select("id_1", "id_2")
    ) == [
        (a, b)
        for a, day_a, start_a, end_a in rows
        for b, day_b, start_b, end_b in rows
        if day_a is not None and day_a == day_b and start_a < end_b and start_b < end_a
    ]


def test_range_join_handles_any_width(spark, rng):
    points = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63)) for _ in range(150)
    }
    points = sorted(points | {LONG_MIN, LONG_MAX, -1, 0, 63, 64, 4095, 4096})
    ranges = [(n, *rng.choices([*points, None], k=2)) for n in range(150)]
    ranges += [(150, LONG_MIN, LONG_MAX), (151, 64, 64)]
    joined_df = range_join(
        spark.createDataFrame(ranges, "id int, lo bigint, hi bigint"),
        "lo",
        "hi",
        spark.createDataFrame([(point,) for point in points], "point bigint"),
        "point",
    )
    assert collect_sorted_rows(joined_df.select("id", "point")) == [
        (n, p)
        for n, lo, hi in ranges
        if None not in (lo, hi)
        for p in points
        if lo <= p <= hi
    ]


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_overlap_join_distributes_skewed_interval_across_partitions(spark):
    intervals_df = spark.range(0, 2500, 1, 1).selectExpr(
        "id", "1 day", "0 start_time", "9 end_time"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = overlap_join(intervals_df, intervals_df, ["day"])
        assert pairs_df.count() == 2500**2 and largest_task_share(pairs_df) < 0.25


def test_range_join_distributes_wide_ranges_across_partitions(spark):
    ranges_df = spark.range(100, numPartitions=1).selectExpr(
        "id AS lo", "id + 49999 AS hi"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = range_join(
            ranges_df, "lo", "hi", spark.range(60_000, numPartitions=1), "id"
        )
        assert pairs_df.count() == 100 * 50_000 and largest_task_share(pairs_df) < 0.3


def test_count_in_ranges_matches_brute_force(spark, rng):
    points = [*rng.choices(range(40), k=60), LONG_MIN, LONG_MAX]
    ranges = [(n, *rng.choices([*points, None, -1], k=2)) for n in range(150)]
    counts_df = count_in_ranges(
        spark.createDataFrame(ranges, "id int, lo bigint, hi bigint"),
        "lo",
        "hi",
        spark.createDataFrame([(point,) for point in points], "point bigint"),
        "point",
        "size",
    )
    assert collect_sorted_rows(counts_df.select("id", "size")) == [
        (n, sum(None not in (lo, hi) and lo <= p <= hi for p in points))
        for n, lo, hi in ranges
    ]


def test_count_earlier_counts_rows_preceding_in_both_orderings(spark, rng):
    rows = [
        (n, *row)
        for n in (1, 2, 16, 37)
        for row in enumerate(rng.sample(range(99), n), 1)
    ]
    df = spark.createDataFrame(rows, "k int, i bigint, v int")
    assert collect_sorted_rows(count_earlier(df, ["k"], "i", ["v"], "earlier")) == [
        (k, i, v, sum(k == g and j < i and w < v for g, j, w in rows))
        for k, i, v in rows
    ]


@pytest.mark.parametrize("rows_per_tile", [2, 8])
def test_tiled_join_matches_inner_join(spark, rng, rows_per_tile):
    left, right = (
        [(rng.choice([1] * 9 + [2, 3]), n % 40) for n in range(60)] for _ in range(2)
    )
    joined_df = tiled_join(
        spark.createDataFrame(left, "k int, a int"),
        spark.createDataFrame(right, "k int, b int"),
        ["k"],
        rows_per_tile,
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (k, a, b) for k, a in left for j, b in right if j == k
    )


def test_salted_left_join_matches_left_join(spark, rng):
    rows = [(rng.choice([1, 1, None, n]), n) for n in range(400)]
    df = spark.createDataFrame(rows, "k int, n int")
    lookup_df = spark.createDataFrame([(k, -k) for k in range(100)], "k int, label int")
    hot_keys = find_hot_keys(df, "k", share=0.1)
    assert 1 in hot_keys and len(hot_keys) <= 10
    joined_df = salted_left_join(df, lookup_df, "k", hot_keys, spread_by="n", salts=8)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "k", "left")
    )


def test_repeat_rows_across_blocks(spark):
    counts = [("none", 0), ("one", 1), ("even", 6), ("odd", 7)]
    df = spark.createDataFrame(counts, "name string, n bigint")
    assert collect_sorted_rows(
        repeat_rows(df, "n", "index", copies_per_block=3)
    ) == sorted((name, n, index) for name, n in counts for index in range(n))


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 6))) for _ in range(60)]
    baskets += [list(range(40))] * 2
    support_counts = Counter(
        s for items in baskets for size in (2, 3) for s in combinations(items, size)
    )
    df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    assert set(
        collect_sorted_rows(find_frequent_itemsets(df, ["basket"], "item", 4))
    ) == {
        (*(*items, None)[:3], count)
        for items, count in support_counts.items()
        if count >= 4
    }


def test_find_similar_pairs_has_full_precision_and_high_recall(spark, rng):
    sets = [{0, *rng.sample(range(14), rng.randint(1, 9))} for _ in range(60)]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = {
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 5 * len(a & b) >= 2 * len(a | b)
    }
    df = spark.createDataFrame(rows * 2, "owner int, member int")
    actual = collect_sorted_rows(find_similar_pairs(df, "owner", "member", 0.4))
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert set(actual) <= expected


def test_insert_skips_conflicts_and_treats_null_keys_as_distinct(spark):
    target_df = spark.createDataFrame([(1, 1), (None, 1)], "a int, b int")
    batch_df = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 3), (1, 2, 2), (None, 1, 4), (None, 1, 5)],
        "a int, b int, arrival int",
    )
    inserted_df = get_rows_to_insert(target_df, batch_df, ["a", "b"], ["arrival"])
    assert collect_sorted_rows(inserted_df.select("arrival")) == [(2,), (4,), (5,)]


def test_upsert_preserves_ids_overwrites_with_null_and_rejects_duplicate_keys(spark):
    existing_rows = [(4, "a", 1), (5, "a", 2), (7, "b", 3)]
    target_df = spark.createDataFrame(existing_rows, "id bigint, k string, v int")
    batch_df = spark.createDataFrame(
        [("a", None), ("c", 8), (None, 1), (None, 2)], "k string, v int"
    )
    merged_df = upsert(target_df, batch_df, ["k"], ["v"], "id", ["k", "v"])
    assert collect_sorted_rows(
        merged_df.selectExpr("id", "k", "v", "outcome", "previous.v AS old")
    ) == [
        (4, "a", None, "updated", 1),
        (5, "a", None, "updated", 2),
        (7, "b", 3, "kept", None),
        (8, "c", 8, "inserted", None),
        (9, None, 1, "inserted", None),
        (10, None, 2, "inserted", None),
    ]
    with pytest.raises(DuplicateKeyError):
        upsert(target_df, batch_df.union(batch_df), ["k"], ["v"], "id", ["k"])


def test_defaults_apply_only_to_missing_columns(spark):
    df = spark.createDataFrame([(None,)], "given int")
    assert collect_sorted_rows(
        with_defaults(df, {"given": lit(1), "omitted": lit(2)})
    ) == [(None, 2)]
