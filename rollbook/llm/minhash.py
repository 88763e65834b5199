"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute each text's word shingle set and MinHash signature, and deduplicate identical sets.
2. Generate candidates from sets whose signatures match on an entire band.
3. Compare each candidate pair's signatures in batches. Prune the pair as soon as its posterior
   probability of reaching the threshold is negligible (Satuluri and Parthasarathy, 2012).
4. Cluster texts using the remaining pairs. Fetch only the clustered texts, once each, and verify
   the unpruned pairs within each cluster by exact Jaccard similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from rollbook.llm import arrays
from rollbook.llm.frames import broadcast_if_small, row_struct
from rollbook.llm.linking import (
    BLOCK_WEIGHT,
    Matcher,
    PairTest,
    components,
    drop_singleton_groups,
    link_groups,
)
from rollbook.llm.texts import (
    Texts,
    ngram_hashes,
    split_batches,
    text_or_empty,
    text_slices,
)
from rollbook.sources.scratch import materialize, materialized

_HASHES_PER_BATCH = 32
# Signatures store one byte per minimum, so distinct minima collide at a rate of 1 / _BYTE_VALUES.
_BYTE_VALUES = 256
_TEXT_BYTES_PER_WEIGHT = 4096
_SHINGLE_SET_KEY = ["variant", "digest"]


@dataclass(frozen=True)
class Similarity:
    """Similarity and recall settings for near-duplicate detection.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A shingle is a sequence
    of `shingle_words` consecutive words; shorter texts form a single shingle. Shingles are
    deduplicated within each text and compared by 64-bit hash.

    Attributes:
        threshold: Minimum Jaccard similarity required to link two shingle sets.
        miss_probability: Upper bound on both the banding false negative rate for pairs at the
            threshold and the posterior probability discarded by pruning. Pairs with higher
            similarity are missed far less often.
        hashes: Number of hashes in a signature.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, using the widest bands that meet `miss_probability`."""
        for width in range(min(self.hashes, 16), 0, -1):
            for n_bands in range(1, self.hashes // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss_probability:
                    return n_bands, width
        raise ValueError(f"{self.hashes} hashes are too few for this threshold")

    def least_agreements(self) -> list[int]:
        """Return the minimum cumulative hash matches needed to avoid pruning after each batch.

        Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold's match rate equals the binomial probability of at most m successes
        in n + 1 trials.
        """
        match_rate = min(
            self.threshold + (1 - self.threshold) / _BYTE_VALUES, 1 - 1e-12
        )
        batch_ends = [
            *range(_HASHES_PER_BATCH, self.hashes, _HASHES_PER_BATCH),
            self.hashes,
        ]
        min_matches = []
        for n in batch_ends:
            posterior = accumulate(
                _binomial_pmf(n + 1, m, match_rate) for m in range(n)
            )
            min_matches.append(
                sum(p < self.miss_probability / len(batch_ends) for p in posterior)
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        batch = Texts.of(texts)
        words = batch.words(
            (batch.data != 0x20) & ((batch.data < 0x09) | (batch.data > 0x0D))
        )
        hashes = words.hashes(pc.ascii_lower(words.vocabulary))
        shingles, offsets = ngram_hashes(
            hashes, words.bounds, self.shingle_words, keep_short=True
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_idx = arrays.run_offsets(shingles, arrays.row_indices(offsets))[:-1]
        return np.split(
            shingles[unique_idx], np.searchsorted(unique_idx, offsets[1:-1])
        )

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute MinHash signature bytes and LSH band keys, with one row per shingle set."""
        offsets = arrays.lengths_to_offsets(
            np.array([len(shingles) for shingles in sets])
        )
        # Shingle hashes are already well mixed, so an odd multiplier is enough to permute them.
        values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        factors = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.hashes, np.uint32)
            | 1
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        permuted = np.empty_like(values)
        minima = np.zeros((len(sets), self.hashes), np.uint32)
        minima[nonempty_rows] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(values, f, out=permuted), starts)
                for f in factors
            ]
        )
        n_bands, width = self.banding()
        keys = arrays.hash_table_keys(
            minima[:, : n_bands * width].reshape(-1, n_bands, width)
        )
        return (minima >> 1).astype(np.uint8), keys


@materialized
def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its minimum id, and the document with that id is kept.
    Null texts and texts without words have empty shingle sets and no edges. Rows with the same id
    are treated as one document and share a component. Rows with a null id are never linked, have a
    null component and are kept. Other columns are ignored.

    Args:
        block_weight: Number of short texts from one group that a task compares at a time. Does not
            affect the result.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("node"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_df = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    set_counts = valid_df.groupBy(_SHINGLE_SET_KEY).agg(
        F.min("node").alias("original"), count("*").alias("n")
    )
    dup_sets = materialize(set_counts.filter("n > 1").drop("n"))
    canonical_df = (
        valid_df.join(dup_sets, _SHINGLE_SET_KEY)
        .withColumn("node", col("original"))
        .drop("original")
    )
    deduped_df = valid_df.join(dup_sets, _SHINGLE_SET_KEY, "left_anti").unionByName(
        materialize(canonical_df.distinct())
    )
    candidates = materialize(
        drop_singleton_groups(deduped_df.drop("digest", "n_shingles"))
    )
    # Use the shared band count as centrality: an original shares more bands than its edited copies.
    candidates = candidates.withColumn("centrality", array_size("groups"))
    candidate_links = link_groups(
        candidates, _signature_matcher(similarity), block_weight
    )

    centralities = candidates.groupBy("node").agg(
        F.max("centrality").alias("centrality")
    )
    clusters = materialize(components(candidate_links).join(centralities, "node"))
    text_bytes = octet_length("text")
    clustered_df = texts.join(broadcast_if_small(clusters), "node").select(
        "node",
        "centrality",
        array("component").alias("groups"),
        least(ceil(text_bytes / _TEXT_BYTES_PER_WEIGHT), lit(block_weight)).alias(
            "weight"
        ),
        xxhash64("text").alias("variant"),
        text_or_empty().alias("text"),
    )
    clustered_df = materialize(clustered_df.filter(text_bytes > 0).distinct())
    verified_links = link_groups(clustered_df, _exact_matcher(similarity), block_weight)

    dup_links = valid_df.join(dup_sets, _SHINGLE_SET_KEY).selectExpr(
        "node AS src", "original AS dst"
    )
    component = coalesce("component", "node")
    return sketches.join(
        components(verified_links.unionByName(dup_links)), "node", "left"
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    If several rows share a retained id, keep the one whose text sorts first.
    """
    dup_ids = materialize(
        near_duplicate_groups(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    keyed_df = documents.select(row_struct(documents), "doc_id")
    deduped_df = keyed_df.join(
        broadcast_if_small(dup_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dup_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_df = keyed_df.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        first_row = min_by("row", struct(isnull("row.text"), "row.text")).alias("row")
        deduped_df = deduped_df.unionByName(
            repeated_df.groupBy("doc_id").agg(first_row)
        )
    return deduped_df.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each text's shingle count, shingle set hash, MinHash signature and LSH band keys.

    The 128-bit set hash is stored in the `_SHINGLE_SET_KEY` columns, and band keys in ``groups``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.shingle_sets(batch["text"])
            signatures, keys = similarity.sketch(sets)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            idx = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": np.array([len(shingles) for shingles in sets]),
                    "variant": digests[0::2],
                    "digest": digests[1::2],
                    "signature": arrays.binary_array(
                        signatures.ravel(), idx * similarity.hashes
                    ),
                    "groups": arrays.list_array(keys.ravel(), idx * keys.shape[1]),
                }
            )

    return texts.withColumn("text", text_or_empty()).mapInArrow(
        sketch_partition,
        "node bigint, n_shingles bigint, variant bigint, digest bigint, signature binary, "
        "groups array<bigint>",
    )


def _signature_matcher(similarity: Similarity) -> Matcher:
    min_matches = similarity.least_agreements()

    def matcher(table: pa.Table, _: np.ndarray) -> PairTest:
        signatures = arrays.bytes_and_offsets(table["signature"])[0].reshape(
            len(table), -1
        )
        return _sequential_test(signatures, min_matches)

    return matcher


def _exact_matcher(similarity: Similarity) -> Matcher:
    min_matches = similarity.least_agreements()
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)

    def matcher(table: pa.Table, tile_offsets: np.ndarray) -> PairTest:
        texts = table["text"].combine_chunks()
        chunks = [similarity.shingle_sets(texts[s]) for s in text_slices(texts)]
        prefilter = _sequential_test(
            np.vstack([similarity.sketch(c)[0] for c in chunks]), min_matches
        )
        sets = [shingles for chunk in chunks for shingles in chunk]
        sizes = np.array([len(shingles) for shingles in sets])
        count_overlap = _overlap_counter(sets, tile_offsets)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matched = prefilter(left, right)
            left, right = left[matched], right[matched]
            intersection = count_overlap(left, right)
            union = sizes[left] + sizes[right] - intersection
            meets_threshold = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            matched[matched] = meets_threshold & (intersection > 0)
            return matched

        return is_similar

    return matcher


def _sequential_test(signatures: np.ndarray, min_matches: list[int]) -> PairTest:
    """Build a predicate that checks row pairs against `min_matches` after each batch of hashes."""
    starts = range(0, signatures.shape[1], _HASHES_PER_BATCH)
    batches = [
        signatures[:, start : start + _HASHES_PER_BATCH].copy() for start in starts
    ]

    def passes_pruning(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        active, match_counts = np.arange(len(left)), 0
        for batch, min_count in zip(batches, min_matches, strict=True):
            equal = batch.take(left[active], axis=0) == batch.take(
                right[active], axis=0
            )
            match_counts = match_counts + np.einsum(
                "ij->i", equal.view(np.uint8)
            ).astype(np.int32)
            meets_minimum = match_counts >= min_count
            active = active[meets_minimum]
            match_counts = match_counts[meets_minimum]
            if not len(active):
                break
        passed = np.zeros(len(left), bool)
        passed[active] = True
        return passed

    return passes_pruning


def _overlap_counter(sets: list[np.ndarray], tile_offsets: np.ndarray) -> PairTest:
    """Build a function that computes intersection sizes for pairs of shingle sets within a tile.

    Sets are encoded as bitmaps, with one bit per shingle found in at least two of the tile's sets.
    """
    bitmaps = []
    for tile_start, tile_end in pairwise(tile_offsets.tolist()):
        tile_sets = sets[tile_start:tile_end]
        _, shingle_idx, doc_freq = np.unique(
            np.concatenate(tile_sets), return_inverse=True, return_counts=True
        )
        # Shingles unique to one set all map to bit 0, which is then cleared.
        bit_idx = (np.cumsum(doc_freq > 1) * (doc_freq > 1))[shingle_idx]
        n_bits = 64 * (bit_idx.max(initial=0) // 64 + 1)
        for start, stop in pairwise(accumulate(map(len, tile_sets), initial=0)):
            bits = np.zeros(n_bits, bool)
            bits[bit_idx[start:stop]] = True
            bits[0] = False
            bitmaps.append(np.packbits(bits).view(np.uint64))
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    offsets = arrays.lengths_to_offsets(widths)
    packed = np.concatenate(bitmaps)

    def count_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = widths[left]
        lhs, rhs = (
            packed[arrays.concat_ranges(offsets[side], width)] for side in (left, right)
        )
        counts = np.bitwise_count(lhs & rhs).astype(np.int64)
        return arrays.reduce_rows(np.add, counts, arrays.lengths_to_offsets(width))

    return count_overlap


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    log_prob = successes * math.log(p) + (trials - successes) * math.log1p(-p)
    return math.exp(math.log(math.comb(trials, successes)) + log_prob)
