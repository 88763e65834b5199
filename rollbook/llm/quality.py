"""Score text quality with an additive model over structural features.

The features don't depend on a language or a word list. They distinguish prose from lists, all-caps
text, symbol runs, numeric tables and repetition. The model's lookup tables show each feature's
contribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from rollbook.llm import texts as kinds
from rollbook.llm.additive import AdditiveModel, fit_additive_model
from rollbook.llm.arrays import (
    lengths_to_offsets,
    list_array,
    mix64,
    row_indices,
    reduce_rows,
    run_offsets,
    share,
)
from rollbook.llm.frames import broadcast_if_small, uniform_draw
from rollbook.llm.texts import (
    Texts,
    ngram_hashes,
    split_batches,
    text_or_empty,
    text_slices,
)
from rollbook.sources.scratch import staged

SAMPLE_DOCUMENTS = 20_000
INTERACTIONS = 8


@dataclass(frozen=True)
class QualityModel:
    """A trained text quality classifier."""

    additive: AdditiveModel

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = [
                self.additive.chances(_feature_matrix(texts[rows]))
                for rows in text_slices(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return predict_proba(text_or_empty(text))

    def terms(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the log-odds lookup table for each feature and feature pair, keyed by name."""
        feature_names = list(compute_text_metrics(pa.array([], pa.string())))
        tables = self.additive.tables
        return {
            tuple(feature_names[feature] for feature in term): tables[term]
            for term in tables
        }


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = SAMPLE_DOCUMENTS,
    n_interactions: int = INTERACTIONS,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict `label_col` (0 or 1) in `labels` from texts joined on ``doc_id``.

    At most `sample_size` labelled documents are used, and only their features are collected to the
    driver. Null ids, null labels and other columns are ignored. Multiple labels for one id are
    averaged, and duplicate documents count once. With no labelled documents, every score is 0.5.
    The model is independent of row order and partitioning.
    """
    targets_df = (
        labels.select("doc_id", col(label_col).cast("double").alias("target"))
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("target").alias("target"), uniform_draw(seed, "doc_id").alias("draw"))
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _feature_matrix(batch["text"])
            vectors = list_array(
                features.ravel(), features.shape[1] * np.arange(len(batch) + 1)
            )
            yield batch.select(["draw", "target"]).append_column("features", vectors)

    with staged(documents.sparkSession, targets_df) as targets_df:
        sampled_targets_df = targets_df.filter(
            col("draw") * targets_df.count() < sample_size
        )
        sample = (
            documents.select("doc_id", "text")
            .join(broadcast_if_small(sampled_targets_df), "doc_id")
            .select("draw", "target", text_or_empty().alias("text"))
            .mapInArrow(
                extract_features, "draw double, target double, features array<double>"
            )
            .distinct()
            .orderBy("draw", "features")
            .limit(sample_size)
            .toArrow()
        )
    n_features = len(compute_text_metrics(pa.array([], pa.string())))
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return QualityModel(
        fit_additive_model(features, sample["target"].to_numpy(), n_interactions)
    )


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named metrics over each full text. Ratios with a zero denominator are 0."""
    batch = Texts.of(texts)
    classes = batch.classes()
    words = batch.words(classes < kinds.SPACE)
    lines = batch.words(classes != kinds.NEWLINE)
    n_bytes, n_words, n_lines = (
        np.diff(b) for b in (batch.bounds, words.bounds, lines.bounds)
    )

    def byte_ratio(char_class: int) -> np.ndarray:
        return share(
            np.diff(np.flatnonzero(classes == char_class).searchsorted(batch.bounds)),
            n_bytes,
        )

    def word_mean(values: np.ndarray) -> np.ndarray:
        return share(reduce_rows(np.add, values, words.bounds), n_words)

    def line_mean(values: np.ndarray) -> np.ndarray:
        return share(reduce_rows(np.add, values, lines.bounds), n_lines)

    word_bytes = words.ends - words.starts
    line_bytes = lines.ends - lines.starts
    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    repeats_previous = np.zeros(len(words.codes) + 1, bool)
    repeats_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    repeats_previous[words.bounds] = False
    hashes = mix64(words.codes.astype(np.uint64) + np.uint64(1))
    repeated_words, top_word = _repetition_ratios(hashes, words.bounds)
    repeated_trigrams, top_trigram = _repetition_ratios(
        *ngram_hashes(hashes, words.bounds, 3)
    )
    repeated_lines, _ = _repetition_ratios(
        mix64(lines.codes.astype(np.uint64)), lines.bounds
    )
    return {
        "log_words": np.log1p(n_words),
        "log_lines": np.log1p(n_lines),
        "upper_case": byte_ratio(kinds.UPPER),
        "digits": byte_ratio(kinds.DIGIT),
        "sentence_marks": byte_ratio(kinds.STOP),
        "other_punctuation": byte_ratio(kinds.PAUSE),
        "symbols": byte_ratio(kinds.SYMBOL),
        "white_space": 1
        - share(reduce_rows(np.add, word_bytes, words.bounds), n_bytes),
        "log_word_length": np.log1p(word_mean(word_bytes)),
        "log_longest_word": np.log1p(reduce_rows(np.maximum, word_bytes, words.bounds)),
        "short_words": word_mean((word_bytes <= 3) & (first_class <= kinds.UPPER)),
        "capitalised_words": word_mean(first_class == kinds.UPPER),
        "unlettered_words": word_mean(
            (first_class > kinds.UPPER) & (last_class > kinds.UPPER)
        ),
        "sentence_ends": word_mean(last_class == kinds.STOP),
        "echoed_words": word_mean(repeats_previous[:-1]),
        "repeated_words": repeated_words,
        "top_word": top_word,
        "repeated_triples": repeated_trigrams,
        "top_triple": top_trigram,
        "repeated_lines": repeated_lines,
        "log_line_length": np.log1p(line_mean(line_bytes)),
        "short_lines": line_mean(line_bytes < 30),
        "finished_lines": line_mean(classes[lines.ends - 1] == kinds.STOP),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_metrics(texts).values()))


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text fractions of items that duplicate any earlier item, and the most frequent."""
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_hashes[start:end].sort()
    text_idx = row_indices(offsets)
    runs = run_offsets(sorted_hashes, text_idx)
    n_distinct = np.bincount(text_idx[runs[:-1]], minlength=len(offsets) - 1)
    max_repeats = reduce_rows(
        np.maximum, np.diff(runs) - 1, lengths_to_offsets(n_distinct)
    )
    n_items = np.diff(offsets)
    return share(n_items - n_distinct, n_items), share(max_repeats, n_items)
