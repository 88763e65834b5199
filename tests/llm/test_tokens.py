"""Tests for fragment-based tokenization and token file round trips."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.llm import tokenizing
from rollbook.llm.jobs import token_file_contents
from rollbook.llm.token_files import Layout, read_token_files, write_token_files
from rollbook.llm.tokenizing import Encoder, tokenizer_file
from tests import support
from tests.llm.corpus import make_documents_df, prose

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
# Splitting at the wrong boundary between these strings would change the token IDs.
EDGE_CASE_STRINGS = [
    *" \n\t\r.,'sA1é!Σжİ\x00\x1c\x85\xa0́ 　漢😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_fragment_encoding_matches_full_text_encoding(
    spark, plain_ids, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_FRAGMENTS", 50)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 500)
    encoder = Encoder.load(spark, tokenizer_file(name), end_id=7)
    assert encoder.by_fragment
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=30
    ).map("".join)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.none() | text_strategy, max_size=6))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*plain_ids(name, text), 7] for text in texts
        ]

    assert_matches_reference()
    alphabet = " ".join(f"a{chr(code_point) * 2}" for code_point in range(0x21, 0x530))
    assert encode_texts(encoder, [alphabet]) == [[*plain_ids(name, alphabet), 7]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    encoder = Encoder.load(spark, path, end_id=0)
    assert not encoder.by_fragment
    text = "One, two.\nThree"
    assert encode_texts(encoder, [text]) == [[*tokenizer.encode(text).ids, 0]]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    encoder = Encoder.load(
        spark, tokenizer_file(BYTE_BPE), end_id=0, special_as_text=True
    )
    assert 50256 not in encode_texts(encoder, ["a <|endoftext|> b"])[0]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_all_documents_in_order(
    spark, plain_ids, output, encoding, stored_as
):
    rows = [(n * 37 % 400, prose(n, 60)) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (402, prose(0, 30_000)),
        (403, "twice"),
        (403, "twice"),
    ]
    rows += [(None, "no id"), (-5, "first")]
    encoder = Encoder.load(spark, tokenizer_file(WORD_BPE), end_id=1)
    layout = Layout(encoding, row_group_bytes=16_000, page_bytes=2_000)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(make_documents_df(spark, rows), encoder, output, layout)

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    token_ids = [[*plain_ids(WORD_BPE, text), 1] for _, text in rows]
    starts = list(accumulate(map(len, token_ids), initial=0))
    tokens_df = read_token_files(spark, output)
    assert support.collect_rows(tokens_df.orderBy("position")) == [
        (row[0], n, starts[n], len(token_ids[n]), token_ids[n])
        for n, row in enumerate(rows)
    ]

    files = [pq.ParquetFile(path) for path in sorted(Path(output).glob("*.parquet"))]
    assert len(files) > 1 and files[0].num_row_groups > 1
    assert [n for f in files for n in f.read()["doc_id"].to_pylist()] == [
        row[0] for row in rows
    ]
    doc_id_chunk, _, token_ids_chunk = map(
        files[0].metadata.row_group(0).column, range(3)
    )
    assert any(stored_as in name for name in token_ids_chunk.encodings)
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index

    plan = support.get_physical_plan(tokens_df.filter("doc_id = 7").select("start"))
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan.partition("ReadSchema")[2]


def test_empty_input_round_trips(spark, output):
    encoder = Encoder.load(spark, tokenizer_file(WORD_BPE), end_id=1)
    write_token_files(make_documents_df(spark, []), encoder, output)
    assert read_token_files(spark, output).count() == 0


def test_job_reports_token_offsets_counts_and_checksums(spark, small, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*plain_ids(WORD_BPE, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert support.collect_sorted_rows(token_file_contents(spark, small)) == expected
