"""Detect benchmark items in training texts, including edited or reworded copies.

Matching uses seed-and-extend, with word trigrams as seeds. A first pass computes the document
frequency of each benchmark seed to separate rare seeds from common phrases. A second pass joins
texts to items on their seeds and, where enough seeds cluster together, runs a word-level local
alignment of passage and item (Smith and Waterman, 1981).

The benchmark is split into chunks (`_Panel`) of bounded size, and each chunk's index is broadcast
in turn, so no training text is shuffled. Words are runs of letters and digits, compared
case-insensitively. In Chinese and Japanese, each character is a word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from rollbook.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    slices_by_size,
    concat_ranges,
    reduce_rows,
    run_offsets,
)
from rollbook.llm.frames import broadcast_if_small, row_struct
from rollbook.llm.texts import (
    DIGIT,
    Texts,
    Words,
    ngram_hashes,
    split_batches,
    text_or_empty,
)
from rollbook.operators.frames import union_all
from rollbook.operators.skew import join_aggregates
from rollbook.sources.scratch import materialize, staged

BENCHMARK_CHUNK_BYTES = 8 << 20

_SEED_WORDS = 3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Seed weights: a passage qualifies for alignment with two rare seeds, six common ones, or a mix.
_RARE_EVIDENCE = 3
_COMMON_EVIDENCE = 1
_ENOUGH_EVIDENCE = 6
# A seed is dropped as template text if the number of items containing it exceeds both this
# threshold and the median for its item's seeds.
_TEMPLATE_ITEMS = 32
# The range of lead bytes of kana and Han characters, which take three bytes in UTF-8.
_CJK_LEAD_BYTES = (0xE3, 0xE9)
_FILTER_BITS = 23
_MAX_HITS_PER_BATCH = 1 << 20

_LEAK_SCHEMA = (
    "doc_id bigint, row_key bigint, item_id bigint, score int, similarity double, "
    "begin bigint, end bigint"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A leak
    must reach the score of an exact match on a fraction `share` of the item's words, with that word
    count clipped between `fewest_words` and `enough_words`. An item shorter than `fewest_words`
    must match exactly; one with fewer than three words never matches.

    Attributes:
        rare_share: A seed is common if it occurs in more than this fraction of the documents and
            in more than `rare_documents` of them.
    """

    share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13
    rare_share: float = 0.001
    rare_documents: int = 20

    def least_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score that counts as a leak for each item length, given in words."""
        min_words = np.clip(
            self.share * item_lengths, self.fewest_words, self.enough_words
        )
        return _MATCH * np.minimum(min_words, item_lengths)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    panel_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Find each document's best matching passage per item of `benchmark` (``item_id``, ``text``).

    Null and empty texts never match. Items are deduplicated by text, keeping the lowest id.
    Duplicate rows and rows with a shared or null id are each evaluated on their own text. Ties go
    to the earliest passage. Other columns are ignored.

    Returns:
        ``doc_id``, ``row_key`` (a hash of id and text), ``item_id``, the alignment's ``score``,
        its ``similarity`` (1 for an exact copy of the whole item), and the passage's code point
        offsets ``begin`` (inclusive) and ``end`` (exclusive).
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), _row_key(), text_or_empty().alias("text")
    )
    max_rare_frequency = max(rule.rare_documents, rule.rare_share * documents.count())
    leaks = [documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for items in _chunk_benchmark(benchmark, panel_bytes):
        index = _Panel.of(items)
        is_rare = _seed_document_frequencies(texts, index) <= max_rare_frequency
        seed_weights = np.where(is_rare, _RARE_EVIDENCE, _COMMON_EVIDENCE)
        leaks.append(materialize(_search_chunk(texts, index, seed_weights, rule)))
    return union_all(leaks)


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and best `find_leaks` match.

    The match columns are null if there is no match. Score ties go to the lowest item id.
    """
    match_cols = ["item_id", "score", "similarity", "begin", "end"]
    best_match = F.min(struct((-col("score")).alias("rank"), *match_cols)).alias("best")
    leaks = find_leaks(documents, benchmark, rule).distinct()
    leak_stats = leaks.groupBy("row_key").agg(count("*").alias("n_items"), best_match)
    return join_aggregates(
        documents.select("doc_id", _row_key()), leak_stats, "row_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in match_cols),
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, preserving all columns."""
    leaked_keys = broadcast_if_small(
        find_leaks(documents, benchmark, rule).select("row_key")
    )
    keyed_rows = documents.select(row_struct(documents), _row_key())
    return keyed_rows.join(leaked_keys, "row_key", "left_anti").select("row.*")


class Alignment(NamedTuple):
    """An alignment score and its word span in the passage, from `begin` to `end` (exclusive)."""

    score: int
    begin: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of two word sequences, filling the score matrix row by row.

    Each cell packs its score in the high 32 bits and its alignment start in the low 32 bits, so
    taking maxima also propagates the start. Gaps within a row are handled by a cumulative maximum.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (_GAP * scale)
    prev_row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        diagonal = prev_row[:-1] + np.where(
            passage == word, _MATCH * scale, _MISMATCH * scale
        )
        row = initial_row.copy()
        np.maximum(
            row[1:], np.maximum(diagonal, prev_row[1:] + _GAP * scale), out=row[1:]
        )
        prev_row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((prev_row >> 32).argmax())
        score, begin = divmod(int(prev_row[end]), scale)
        if score > best.score:
            best = Alignment(score, begin, end)
    return best


@dataclass(frozen=True)
class _Panel:
    """A benchmark chunk's word hashes and an inverted index from its sorted seeds to its items."""

    item_ids: pa.Array
    words: np.ndarray
    word_bounds: np.ndarray
    seeds: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Panel":
        words, hashes = _hash_words(Texts.of(items["text"]))
        seeds, offsets = ngram_hashes(hashes, words.bounds, _SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        seeds = seeds[order]
        item = row_indices(offsets)[order]
        run_starts = run_offsets(seeds, item)[:-1]
        seeds, item = seeds[run_starts], item[run_starts]

        seed_freqs = np.diff(run_offsets(seeds))
        seed_freqs = np.repeat(seed_freqs, seed_freqs)
        item_offsets = lengths_to_offsets(np.bincount(item, minlength=len(items)))
        median = seed_freqs[np.lexsort((seed_freqs, item))][
            (item_offsets[item] + item_offsets[item + 1]) // 2
        ]
        is_distinctive = seed_freqs <= np.maximum(median, _TEMPLATE_ITEMS)
        seeds = seeds[is_distinctive]
        item = item[is_distinctive]
        seed_offsets = run_offsets(seeds)
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids, hashes, words.bounds, seeds[seed_offsets[:-1]], item, seed_offsets
        )

    def seed_filter(self) -> np.ndarray:
        """Build a prefilter on the top hash bits that rejects most n-grams with one lookup."""
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[_filter_slots(self.seeds)] = True
        return table

    def hits(
        self, hashes: np.ndarray, offsets: np.ndarray, seed_filter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, word position and seed index of each seed occurrence."""
        ngrams, offsets = ngram_hashes(hashes, offsets, _SEED_WORDS)
        positions = np.flatnonzero(seed_filter[_filter_slots(ngrams)])
        seed = np.searchsorted(self.seeds, ngrams[positions])
        is_seed = self.seeds[np.minimum(seed, len(self.seeds) - 1)] == ngrams[positions]
        positions = positions[is_seed]
        seed = seed[is_seed]
        doc = np.searchsorted(offsets, positions, "right") - 1
        return doc, positions - offsets[doc], seed


def _chunk_benchmark(benchmark: DataFrame, panel_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate items and hash-partition them into tables of up to about `panel_bytes` of text."""
    distinct_items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )
    with staged(benchmark.sparkSession, distinct_items) as items:
        total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_chunks = math.ceil(total_bytes / panel_bytes)
        for chunk_id in range(num_chunks):
            chunk = items.filter(
                pmod(xxhash64("text"), lit(num_chunks)) == chunk_id
            ).toArrow()
            if len(chunk):
                yield chunk


def _seed_document_frequencies(texts: DataFrame, index: _Panel) -> np.ndarray:
    """Count the documents in the corpus that contain each seed."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_filter = index.seed_filter()
        counts = np.zeros(len(index.seeds), np.int64)
        for batch in split_batches(batches):
            words, hashes = _hash_words(Texts.of(batch["text"]))
            doc, _, seed = index.hits(hashes, words.bounds, seed_filter)
            np.add.at(counts, np.unique(seed * len(batch) + doc) // len(batch), 1)
        yield pa.record_batch(
            {"seed": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "seed bigint, documents bigint"
    )
    seeds, doc_counts = (
        partial_counts.groupBy("seed").agg(F.sum("documents")).toArrow().columns
    )
    counts = np.zeros(len(index.seeds), np.int64)
    counts[seeds.to_numpy()] = doc_counts.to_numpy()
    return counts


def _search_chunk(
    texts: DataFrame, index: _Panel, seed_weights: np.ndarray, rule: LeakRule
) -> DataFrame:
    item_lengths = np.diff(index.word_bounds)
    min_scores = rule.least_scores(item_lengths)
    # Cap the threshold at each item's total seed weight so that short items can still match.
    total_weights = np.bincount(
        index.holders, seed_weights[row_indices(index.holder_bounds)], len(item_lengths)
    )
    min_weights = np.minimum(total_weights, _ENOUGH_EVIDENCE)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_filter = index.seed_filter()
        for batch in split_batches(batches):
            batch_texts = Texts.of(batch["text"])
            words, hashes = _hash_words(batch_texts)
            hits = index.hits(hashes, words.bounds, seed_filter)
            best: dict[tuple[int, int], Alignment] = {}
            for doc, item, first, last in _find_candidate_passages(
                index, hits, seed_weights, min_weights
            ):
                padding = item_lengths[item] + _SEED_WORDS
                start = words.bounds[doc] + max(first - padding, 0)
                stop = min(words.bounds[doc] + last + padding, words.bounds[doc + 1])
                item_hashes = index.words[
                    index.word_bounds[item] : index.word_bounds[item + 1]
                ]
                score, begin, end = align(item_hashes, hashes[start:stop])
                if score >= min_scores[item] and score > best.get((doc, item), (0,))[0]:
                    best[doc, item] = Alignment(score, start + begin, start + end)
            if not best:
                continue
            (doc, item), (score, begin, end) = (
                np.array([*best]).T,
                np.array([*best.values()]).T,
            )
            char_offsets = lengths_to_offsets(batch_texts.data & 0xC0 != 0x80)
            doc_starts = char_offsets[batch_texts.bounds[doc]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "row_key": batch["row_key"].take(doc),
                    "item_id": index.item_ids.take(item),
                    "score": score.astype(np.int32),
                    "similarity": score / (_MATCH * item_lengths[item]),
                    "begin": char_offsets[words.starts[begin]] - doc_starts,
                    "end": char_offsets[words.ends[end - 1]] - doc_starts,
                }
            )

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)


def _find_candidate_passages(
    index: _Panel,
    hits: tuple[np.ndarray, ...],
    seed_weights: np.ndarray,
    min_weights: np.ndarray,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the document, item, and first and last seed position of each cluster to align.

    A cluster is a run of one item's seeds, each within the item's length of the previous one.
    """
    item_lengths = np.diff(index.word_bounds)
    fan_out = index.holder_bounds[hits[2] + 1] - index.holder_bounds[hits[2]]
    doc_offsets = run_offsets(hits[0])
    for doc_slice in slices_by_size(
        reduce_rows(np.add, fan_out, doc_offsets), _MAX_HITS_PER_BATCH
    ):
        hit_slice = slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
        item = index.holders[
            concat_ranges(index.holder_bounds[hits[2][hit_slice]], fan_out[hit_slice])
        ]
        doc, pos, seed = (
            np.repeat(column[hit_slice], fan_out[hit_slice]) for column in hits
        )
        order = np.lexsort((pos, item, doc))
        doc = doc[order]
        item = item[order]
        pos = pos[order]
        seed = seed[order]
        segment_ids = np.cumsum(np.diff(pos, prepend=0) > item_lengths[item])
        cluster_offsets = run_offsets(doc, item, segment_ids)
        distinct_pairs = np.unique(
            row_indices(cluster_offsets) * len(seed_weights) + seed
        )
        cluster, seed = np.divmod(distinct_pairs, len(seed_weights))
        first = cluster_offsets[:-1]
        last = cluster_offsets[1:] - 1
        is_candidate = (
            np.bincount(cluster, seed_weights[seed]) >= min_weights[item[first]]
        )
        first = first[is_candidate]
        last = last[is_candidate]
        yield from zip(doc[first], item[first], pos[first], pos[last], strict=True)


def _hash_words(texts: Texts) -> tuple[Words, np.ndarray]:
    cjk_starts = np.flatnonzero(
        (texts.data >= _CJK_LEAD_BYTES[0]) & (texts.data <= _CJK_LEAD_BYTES[1])
    )
    words = texts.words(
        texts.classes() <= DIGIT, breaks=np.concatenate([cjk_starts, cjk_starts + 3])
    )
    return words, words.hashes(words.folded_vocabulary())


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")
