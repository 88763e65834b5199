"""Tests for minimax sharding against a dynamic programming reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.llm.jobs import document_shards
from rollbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents_df, prose, with_colliding_columns
from tests.support import settings


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = list(accumulate(sizes, initial=0))
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = [
            min(max(min_capacity[i], total - prefix_sums[i]) for i in range(j + 1))
            for j, total in enumerate(prefix_sums)
        ]
    return min_capacity[-1]


def shard_rows(spark, rows, num_shards, **options):
    df = with_colliding_columns(
        spark.createDataFrame(rows, "key int, id int, bytes int")
    )
    return assign_shards(df, num_shards, col("bytes"), col("key"), col("id"), **options)


@pytest.mark.parametrize(("shards", "cells"), [(1, 256), (7, 2), (12, 256)])
def test_minimizes_largest_shard_size(spark, shards, cells):
    rng = random.Random(shards)
    sizes = (int(rng.paretovariate(1.5) * 9) for _ in range(600))
    rows = [(rng.randrange(300), n, size) for n, size in enumerate(sizes)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = shard_rows(spark, rows, shards, cells_per_shard=cells)
    result = result.orderBy("shard", "slot").collect()
    assert [row[:3] for row in result] == sorted(rows)
    assert len({(row.key, row.shard) for row in result}) == len(
        {row.key for row in result}
    )
    assert {(row["size"], row["group"]) for row in result} == {("my size", "my group")}

    bytes_by_group = Counter()
    bytes_by_shard = Counter()
    slots_by_shard = defaultdict(list)
    for row in result:
        bytes_by_group[row.key] += row.bytes
        bytes_by_shard[row.shard] += row.bytes
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(bytes_by_shard.values()) == min_shard_capacity(
        list(bytes_by_group.values()), shards
    )


def test_skewed_key_leaves_no_shard_empty(spark):
    rows = [(n, n, 10) for n in range(180)] + [(80, 80, 10)] * 100
    sizes = dict(
        shard_rows(spark, rows, 10).groupBy("shard").agg(F.sum("bytes")).collect()
    )
    *others, largest = sorted(sizes.values())
    assert len(sizes) == 10 and largest == 1010 and others[-1] <= 1.5 * others[0]


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    result = shard_rows(
        spark, [(None, None, None), (1, 1, 5), (None, 2, 0)], 5
    ).collect()
    assert {(row.key, row.id, row.shard, row.slot) for row in result} == {
        (1, 1, 0, 0),
        (None, 2, 1, 0),
        (None, None, 1, 1),
    }
    assert shard_rows(spark, [], 3).count() == 0


def test_written_shards_preserve_row_order(spark, output):
    write_shards(shard_rows(spark, [(-n, n, 1) for n in range(40)], 2), output)
    files = sorted(Path(output, "shard=1").glob("*.parquet"))
    ids = [
        n for path in files for n in pq.ParquetFile(path).read(["id"])["id"].to_pylist()
    ]
    assert ids == list(range(19, -1, -1))


def test_job_assigns_identical_texts_to_same_shard(spark, tmp_path):
    rows = [(n, prose(n % 70, 20)) for n in range(100)]
    rows += [(100, None), (101, ""), (102, "é"), (103, prose(0, 20_000))]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_by_id = {
        row.doc_id: row for row in document_shards(spark, str(tmp_path)).collect()
    }
    assert all(result_by_id[n].shard == result_by_id[n + 70].shard for n in range(30))
    assert [result_by_id[n]["size"] for n in (100, 101, 102)] == [16, 16, 18]
    assert result_by_id[100].text_crc32 == 0 and len(result_by_id) == len(rows)
