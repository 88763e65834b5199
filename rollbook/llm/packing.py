"""Pack tokenized documents into as few training sequences as possible.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed in its own task:
first with best-fit decreasing, then with a local search that swaps pieces between underfull
sequences. Every swap increases the sum of squared loads, which concentrates the free space in a
few sequences until they are empty. Pooling adds at most about one sequence per pool.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from rollbook.llm.frames import shuffle_partitions, row_struct
from rollbook.llm.texts import split_batches, text_or_empty
from rollbook.llm.tokenizing import ENCODE_BYTES, Encoder
from rollbook.sources.scratch import materialize

POOL_PIECES = 10_000

Bundle = tuple[int, ...]


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document in full and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Null or empty text yields one
    piece containing the end token. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
        ``ids`` (little-endian unsigned 32-bit integers).
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = row_indices(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = np.diff(offsets)[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(ids, lengths_to_offsets(end - start)),
                }
            )

    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    All rows and columns are preserved, except that existing columns with those two names are
    replaced. Rows are pooled by position rather than value, so duplicates do not cause skew. A null
    length counts as 0; a length below 0 or above `capacity` raises an error.
    """
    length = coalesce(col("length").cast("bigint"), lit(0))
    length_error = raise_error(
        lit(f"a piece's length must lie between 0 and {capacity}")
    )
    materialized_df = materialize(
        pieces.select(
            row_struct(pieces, without=["sequence_id", "offset"]),
            when(length.between(0, capacity), length)
            .otherwise(length_error)
            .alias("length"),
            monotonically_increasing_id().alias("ticket"),
        )
    )
    partial_df = materialized_df.filter(col("length") < capacity)
    n_pools = max(1, math.ceil(partial_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("ticket")
        lengths = pool["length"].to_numpy()
        bins = pack_lengths(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        bin_offsets = lengths_to_offsets(np.array([len(b) for b in bins]))
        first_idx = bin_offsets[row_indices(bin_offsets)]
        token_offsets = lengths_to_offsets(lengths[order])
        return pa.table(
            {
                "row": pool["row"].take(order),
                "sequence_id": pool["ticket"].take(order[first_idx]),
                "offset": token_offsets[:-1] - token_offsets[first_idx],
            }
        )

    full_df = materialized_df.filter(col("length") == capacity).selectExpr(
        "row", "ticket AS sequence_id", "0L AS offset"
    )
    packed_df = (
        partial_df.withColumn("pool", pmod(xxhash64("ticket"), lit(n_pools)))
        .repartition(shuffle_partitions(pieces), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, StructType(full_df.schema.fields).toNullable())
    )
    return packed_df.unionByName(full_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``length`` and ``segments``.

    Segments are ordered and map each token span to its document, for building attention masks.
    """
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
        )
    )


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack `lengths` into a small number of bins of size `capacity`; return each bin's indices."""
    return _SwapSearch(lengths, best_fit_decreasing(lengths, capacity), capacity).run()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    # Bit r is set if some bin has exactly r units free. An empty bin is always available.
    free_space_mask = 1 << capacity
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        fit_mask = free_space_mask >> lengths[item]
        remaining = (fit_mask & -fit_mask).bit_length() - 1
        free_space = remaining + lengths[item]
        if bins_by_free_space[free_space]:
            best_bin = bins_by_free_space[free_space].pop()
        else:
            bins.append(best_bin := [])
        if free_space < capacity and not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        best_bin.append(item)
        bins_by_free_space[remaining].append(best_bin)
        free_space_mask |= 1 << remaining
    return bins


class _SwapSearch:
    """Local search that swaps bundles of up to two items between underfull bins until convergence.

    Moving a net amount d from a bin with load b to one with load a increases the sum of squares if
    and only if a + d > b, so a min-heap per bundle size tracks the least-loaded bin holding one.
    """

    def __init__(
        self, lengths: list[int], bins: list[list[int]], capacity: int
    ) -> None:
        self.lengths = lengths
        self.bins = bins
        self.capacity = capacity
        self.fills = [0] * len(bins)
        self.versions = [0] * len(bins)
        self.bundles: list[dict[int, Bundle]] = [{} for _ in bins]
        self.offers: list[list[tuple[int, int, int]]] = [
            [] for _ in range(capacity + 1)
        ]
        self.offered_sizes = 0
        for bin_idx in range(len(bins)):
            self._announce(bin_idx)

    def run(self) -> list[list[int]]:
        """Search until no swap improves the packing or the bin count reaches its lower bound."""
        min_bins = math.ceil(sum(self.lengths) / self.capacity)
        improved = True
        while improved and sum(map(bool, self.bins)) > min_bins:
            improved = False
            for bin_idx in sorted(range(len(self.bins)), key=lambda i: -self.fills[i]):
                while 0 < self.fills[bin_idx] < self.capacity and self._top_up(bin_idx):
                    improved = True
        return [items for items in self.bins if items]

    def _top_up(self, target: int) -> bool:
        """Apply the highest-gain swap into bin `target` and return whether one was found."""
        load = self.fills[target]
        fit_mask = (1 << (self.capacity - load)) - 1
        best_gain, best_swap = 0, None
        for out_size in self.bundles[target]:
            delta_mask = (self.offered_sizes >> (out_size + 1)) & fit_mask
            while delta_mask:
                delta = delta_mask.bit_length()
                delta_mask ^= 1 << (delta - 1)
                if delta * (load + delta) <= best_gain:
                    break
                source = self._emptiest_with(out_size + delta, target)
                gain = (
                    0 if source is None else delta * (load + delta - self.fills[source])
                )
                if gain > best_gain:
                    best_gain = gain
                    best_swap = (source, out_size, out_size + delta)
        if best_swap is None:
            return False
        source, out_size, in_size = best_swap
        outgoing = self.bundles[target][out_size]
        incoming = self.bundles[source][in_size]
        for bin_idx, removed, added in (
            (target, outgoing, incoming),
            (source, incoming, outgoing),
        ):
            self.bins[bin_idx] = [
                item for item in self.bins[bin_idx] if item not in removed
            ] + [*added]
            self._announce(bin_idx)
        return True

    def _emptiest_with(self, size: int, excluded_bin: int) -> int | None:
        heap, excluded_entry = self.offers[size], None
        while heap and (
            heap[0][2] != self.versions[heap[0][1]] or heap[0][1] == excluded_bin
        ):
            entry = heapq.heappop(heap)
            if entry[2] == self.versions[entry[1]]:
                excluded_entry = entry
        bin_idx = heap[0][1] if heap else None
        if excluded_entry:
            heapq.heappush(heap, excluded_entry)
        elif not heap:
            self.offered_sizes &= ~(1 << size)
        return bin_idx

    def _announce(self, bin_idx: int) -> None:
        """Update a bin's load and, if it is underfull, register a swap candidate per bundle size."""
        self.fills[bin_idx] = load = sum(
            self.lengths[item] for item in self.bins[bin_idx]
        )
        self.versions[bin_idx] += 1
        if load == self.capacity:
            return
        length_counts: Counter[int] = Counter()
        items = []
        for item in self.bins[bin_idx]:
            length_counts[self.lengths[item]] += 1
            if length_counts[self.lengths[item]] <= 2:
                items.append(item)
        bundles = {
            self.lengths[a] + self.lengths[b]: (a, b) for a, b in combinations(items, 2)
        }
        bundles |= {self.lengths[item]: (item,) for item in items}
        for size in bundles:
            heapq.heappush(self.offers[size], (load, bin_idx, self.versions[bin_idx]))
            self.offered_sizes |= 1 << size
        self.bundles[bin_idx] = bundles | {0: ()}
