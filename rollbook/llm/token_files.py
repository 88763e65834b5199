"""Store a tokenized corpus as Parquet files optimized for selective reads.

Each row is a document, with its token ids in an array column alongside small metadata columns. Rows
are sorted by ``doc_id`` within and across files. Row groups and pages are kept small and every file
has page indexes, so a range scan reads only a few pages and metadata queries skip the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from rollbook.llm.arrays import binary_array, lengths_to_offsets, list_array
from rollbook.llm.frames import (
    PARTITION_OFFSET_SCHEMA,
    sort_rows,
    with_global_offsets,
    add_batch_offsets,
)
from rollbook.llm.texts import split_batches, text_or_empty
from rollbook.llm.tokenizing import ENCODE_BYTES, Encoder


@dataclass(frozen=True)
class Layout:
    """Parquet layout settings for token files.

    Attributes:
        encoding: ``dictionary`` bit-packs each id to the width needed for a row group's distinct
            ids. ``delta`` stores differences, so a page can be read without a dictionary.
        row_group_bytes: Target row group size, which is also how much a write task buffers.
        page_bytes: Target page size. A page is the unit of a selective read.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        use_dictionary = self.encoding == "dictionary"
        return {
            "compression": "zstd",
            "parquet.writer.version": (
                "PARQUET_1_0" if use_dictionary else "PARQUET_2_0"
            ),
            "parquet.enable.dictionary": use_dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            # Each row holds an entire document, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 128,
        }


def write_token_files(
    documents: DataFrame, encoder: Encoder, path: str, layout: Layout = Layout()
) -> None:
    """Tokenize each document in full and write the token ids to the new directory `path`.

    Null or empty text yields only the end token. Duplicate rows are preserved, rows with the same
    id are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input
    produces a readable, empty dataset. Spark commits each file only after its task succeeds, so
    executor loss leaves no partial output.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                list_array(ids.view("<i4"), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    tokenized_df = sort_rows(texts_df, ["doc_id", xxhash64("text")]).mapInArrow(
        lambda batches: add_batch_offsets(tokenize_batches(batches), "n_tokens"),
        f"doc_id bigint, n_tokens bigint, ids array<int>, {PARTITION_OFFSET_SCHEMA}",
    )
    tokenized_df.write.options(**layout.writer_options()).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``position``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``position`` is the zero-based document index and ``start`` is the global token offset. Filters
    on ``doc_id`` skip row groups and pages, and ``ids`` is read only if selected.
    """
    return with_global_offsets(spark.read.parquet(path), "n_tokens").select(
        "doc_id", "position", "start", "n_tokens", "ids"
    )


def ids_as_bytes(ids: str | Column) -> Column:
    """Serialize an array of token ids as little-endian uint32 values. Null yields empty bytes."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return binary_array(id_lists.flatten().to_numpy().astype("<u4"), offsets)

    return pack(ids)
