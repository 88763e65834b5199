"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.jobs import packed_pieces
from rollbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
)
from rollbook.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    make_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"


def reference_chunks(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, list[int]]]:
    """Return (index, start offset, token IDs) for each chunk, splitting from the end."""
    ends = range(len(token_ids), 0, -capacity)[::-1]
    starts = [0, *ends[:-1]]
    return [
        (n, start, token_ids[start:end])
        for n, (start, end) in enumerate(zip(starts, ends))
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=60))
def test_local_search_keeps_all_items_and_is_no_worse_than_best_fit(lengths):
    bins = pack_lengths(lengths, 50)
    baseline_bins = best_fit_decreasing(lengths, 50)
    loads, baseline_loads = (
        [sum(lengths[i] for i in b) for b in packing]
        for packing in (bins, baseline_bins)
    )
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert max(loads, default=0) <= 50 and len(bins) <= len(baseline_bins)
    assert sum(load**2 for load in loads) >= sum(load**2 for load in baseline_loads)


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([4, 4, 3, 3, 3, 3], 10), ([10, 9, 7, 6, 4, 4], 20)]
)
def test_swaps_save_one_bin_over_best_fit(lengths, capacity):
    assert len(best_fit_decreasing(lengths, capacity)) == 3
    assert len(pack_lengths(lengths, capacity)) == 2


def test_local_search_removes_most_excess_best_fit_bins_on_triplets():
    rng, lengths = random.Random(0), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(251, 280)
        lengths += [first, second, 1024 - first - second]
    best_fit_excess, search_excess = (
        len(pack(lengths, 1024)) - 300 for pack in (best_fit_decreasing, pack_lengths)
    )
    assert best_fit_excess > 30 and search_excess < best_fit_excess / 2


def test_packed_sequences_preserve_every_document(spark, plain_ids):
    rows = [(n, prose(n, 1 + n % 40)) for n in range(200)] + [(200, "same")] * 100
    rows += [
        (201, None),
        (202, ""),
        (None, "no id"),
        (203, prose(0, 5000)),
        (204, " a" * 63),
    ]
    encoder = Encoder.load(spark, tokenizer_file(BYTE_BPE), end_id=2)
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), encoder, 64),
        64,
        pool_pieces=100,
    )

    piece_counts = Counter()
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        token_ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, piece in sequence.segments:
            assert offset == position
            position += length
            piece_counts[doc_id, piece, *token_ids[offset:position]] += 1
        assert position == sequence.length == len(token_ids) <= 64
    assert piece_counts == Counter(
        (doc_id, piece, *token_ids)
        for doc_id, text in rows
        for piece, _, token_ids in reference_chunks([*plain_ids(BYTE_BPE, text), 2], 64)
    )
    assert len(sequences) <= 1.03 * sum(sequence.length for sequence in sequences) / 64


def test_packing_preserves_extra_columns(spark):
    pieces_df = with_colliding_columns(
        spark.createDataFrame([(3, -1), (None, -1)], "length int, offset int")
    )
    first, second = pack_pieces(pieces_df, 4).collect()
    assert (
        first.sequence_id == second.sequence_id
        and min(first.offset, second.offset) == 0
    )
    assert [first[name] for name in COLLIDING_COLUMNS] == [
        f"my {name}" for name in COLLIDING_COLUMNS
    ]
    assert pack_pieces(pieces_df.limit(0), 4).count() == 0
    with pytest.raises(Exception, match="between 0 and 2"):
        pack_pieces(pieces_df, 2)


def test_job_packs_sample_near_optimally(spark, small, plain_ids):
    packed_df = packed_pieces(spark, small)
    expected = [
        (
            row["doc_id"],
            piece,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
        for piece, start, token_ids in reference_chunks(
            [*plain_ids(BYTE_BPE, row["text"]), 2], 1024
        )
    ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    sequence_lengths = [
        length
        for _, length in packed_df.groupBy("sequence_id").agg(F.sum("length")).collect()
    ]
    assert max(sequence_lengths) <= 1024 and len(sequence_lengths) <= 1.03 * math.ceil(
        sum(sequence_lengths) / 1024
    )
