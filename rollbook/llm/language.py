"""Language identification using averaged subword embeddings and a linear softmax classifier.

Each text is represented by the mean embedding of its hashed character n-grams (Joulin et al.,
2017). The model is trained with stochastic gradient descent on bags of words from a bounded sample
of labelled documents. Held-out bags are used to calibrate probabilities by text length and to
estimate the expected subword coverage (the fraction of a text's subwords seen in training).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    create_map,
    lit,
)

from rollbook.llm.arrays import (
    lengths_to_offsets,
    mix64,
    row_indices,
    concat_ranges,
    reduce_rows,
)
from rollbook.llm.frames import uniform_draw
from rollbook.llm.texts import (
    UPPER,
    Texts,
    Words,
    split_batches,
    text_or_empty,
    text_slices,
)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 2_000
MIN_CONFIDENCE = 0.5

_NUM_BUCKETS = 1 << 17
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_BAG_WORDS = (1, 1, 2, 2, 3, 5, 8, 16, 32)
_CALIBRATION_FRACTION = 0.15
_EPOCHS = 3
_MIN_STEPS = 600
_BAGS_PER_STEP = 32
_LEARNING_RATE = 0.5
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        logits: Each subword bucket's embedding multiplied by the softmax weights. The model is
            linear, so averaging these gives the logits of the mean embedding.
        seen: Boolean mask of the buckets seen during training.
        sharpness, growth: For n subwords, the mean logits are scaled by ``sharpness * n**growth``.
        min_familiarity: Subword coverage below which a text is rejected as an unknown language.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    seen: np.ndarray
    log_priors: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    def predict(
        self, text: str | Column, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct of ``lang``, its calibrated probability ``score``, and ``rejected``.

        Texts are not truncated. A prediction is rejected if its score is below `min_confidence` or
        subword coverage is too low. If the text is null or has no letters, or the model had no
        training data, the result is a rejected ``und`` with score 0. Ties between languages are
        broken alphabetically.
        """

        @arrow_udf("lang string, score double, rejected boolean")
        def identify(texts: pa.Array) -> pa.Array:
            slices = list(text_slices(texts, _SLICE_BYTES)) or [slice(0)]
            return pa.concat_arrays(
                [self._identify(texts[s], min_confidence) for s in slices]
            )

        return identify(text_or_empty(text))

    def _identify(self, texts: pa.Array, min_confidence: float) -> pa.Array:
        words = _split_words(texts)
        buckets, offsets = _hash_subwords(words.folded_vocabulary())
        word_stats = np.column_stack(
            [
                np.diff(offsets),
                reduce_rows(np.add, self.seen[buckets], offsets),
                reduce_rows(np.add, self.logits.take(buckets, axis=0), offsets),
            ]
        )
        sums = np.array(
            [reduce_rows(np.add, v[words.codes], words.bounds) for v in word_stats.T]
        )
        counts = np.maximum(sums[0], 1)
        log_probs = _calibrated_log_probs(
            (sums[2:] / counts).T, counts, self.sharpness, self.growth, self.log_priors
        )
        scorable = (
            pc.match_substring_regex(texts, r"\pL").to_numpy(False) & self.seen.any()
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        lang = labels[np.where(scorable, log_probs.argmax(axis=1), -1)]
        score = np.exp(log_probs.max(axis=1)) * scorable
        accepted = (
            scorable
            & (score >= min_confidence)
            & (sums[1] / counts >= self.min_familiarity)
        )
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), score, ~accepted],
            ["lang", "score", "rejected"],
        )


def train_language_model(
    labelled_df: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Other columns, and rows where either column is null, are ignored. Training uses at most
    `sample_documents` distinct texts, roughly balanced across languages, and samples 70 words
    uniformly from each. Language priors are computed over all rows rather than the sample. The
    result is independent of row order and partitioning.

    Raises:
        ValueError: If there are more languages than `sample_documents`.
    """
    valid_df = labelled_df.select("lang", "text").dropna()
    stats = valid_df.groupBy("lang").agg(count("*"), approx_count_distinct("text"))
    stats = stats.limit(sample_documents + 1).collect()
    if len(stats) > sample_documents:
        raise ValueError(
            f"{sample_documents} documents can't represent all the languages"
        )
    counts = {lang: n_documents for lang, n_documents, _ in stats}
    rates = {
        lang: sample_documents / len(stats) / n_distinct
        for lang, _, n_distinct in stats
    }
    bags = _sample_bags(valid_df, rates, sample_documents, seed) if rates else []
    if not len(bags):
        logits = np.zeros((_NUM_BUCKETS, 1))
        seen = np.zeros(_NUM_BUCKETS, bool)
        return LanguageModel((UNDETERMINED,), logits, seen, log_priors=np.zeros(1))

    languages, targets = np.unique(bags["lang"].to_numpy(), return_inverse=True)
    words = _split_words(bags["text"])
    buckets, offsets = _hash_subwords(words.folded_vocabulary())
    lengths = np.diff(offsets)[words.codes]
    buckets = buckets[concat_ranges(offsets[words.codes], lengths)]
    offsets = lengths_to_offsets(lengths)[words.bounds]
    is_holdout = _calibration_mask(targets)
    train_idx = np.flatnonzero(~is_holdout)
    logits = _fit_logits(
        buckets, offsets, targets, train_idx, np.random.default_rng(seed)
    )
    seen = np.zeros(_NUM_BUCKETS, bool)
    seen[buckets[~is_holdout[row_indices(offsets)]]] = True

    calib_idx = np.flatnonzero(is_holdout) if is_holdout.any() else train_idx
    sizes = np.diff(offsets)[calib_idx]
    buckets = buckets[concat_ranges(offsets[calib_idx], sizes)]
    offsets = lengths_to_offsets(sizes)
    mean_logits = reduce_rows(np.add, logits[buckets], offsets) / sizes[:, None]
    coverage = reduce_rows(np.add, seen[buckets], offsets) / sizes
    return LanguageModel(
        tuple(languages),
        logits,
        seen,
        np.log([counts[language] / sum(counts.values()) for language in languages]),
        *_fit_calibration(mean_logits, sizes, targets[calib_idx]),
        min_familiarity=float(np.quantile(coverage, 0.05)) / 2,
    )


def _sample_bags(
    df: DataFrame, rates: dict[str, float], max_documents: int, seed: int
) -> pa.Table:
    """Sample bags of words as ``lang`` and ``text`` rows, contiguous for each document."""
    rate = create_map(*(lit(part) for entry in rates.items() for part in entry))[
        col("lang")
    ]
    draws_df = df.select("lang", text_or_empty().alias("text")).withColumn(
        "draw", uniform_draw(seed, "text") / rate
    )

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(np.array(_BAG_WORDS))
        for batch in split_batches(batches):
            words = _split_words(batch["text"])
            nonempty_rows = np.flatnonzero(np.diff(words.bounds))
            bags = []
            for row in nonempty_rows:
                rng = np.random.default_rng(int(batch["draw"][row].as_py() * 2**52))
                positions = rng.integers(
                    words.bounds[row], words.bounds[row + 1], offsets[-1]
                )
                sampled_words = words.vocabulary.take(
                    words.codes[positions]
                ).to_pylist()
                sampled_words = [_crop_word(word, rng) for word in sampled_words]
                bags.append(
                    [" ".join(sampled_words[a:b]) for a, b in zip(offsets, offsets[1:])]
                )
            bags = pa.array(bags, pa.list_(pa.string()))
            yield batch.select(["lang", "draw"]).take(nonempty_rows).append_column(
                "bags", bags
            )

    sample = (
        draws_df.filter("draw < 1")
        .distinct()
        .mapInArrow(build_bags, "lang string, draw double, bags array<string>")
        .orderBy("draw", "lang")
        .limit(max_documents)
        .toArrow()
    )
    lang = sample["lang"].take(np.repeat(np.arange(len(sample)), len(_BAG_WORDS)))
    return pa.table({"lang": lang, "text": pc.list_flatten(sample["bags"])})


def _crop_word(word: str, rng: np.random.Generator, max_length: int = 32) -> str:
    """Randomly crop a word to `max_length`, as scripts without spaces produce unbounded words."""
    start = rng.integers(len(word) - max_length + 1) if len(word) > max_length else 0
    return word[start : start + max_length]


def _split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    batch = Texts.of(texts)
    return batch.words(batch.classes() <= UPPER)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash character n-grams, with word boundary markers. Return buckets and per-word offsets."""
    padded = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(padded).to_numpy()
    joined = Texts.of(padded).data.tobytes().decode() + " " * _MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    n_chars = len(code_points) - _MAX_SUBWORD_LENGTH
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(n_chars)

    buckets = np.empty((n_chars, _MAX_SUBWORD_LENGTH), np.int32)
    hashes = np.zeros(n_chars, np.uint64)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = mix64(hashes + code_points[shift : shift + n_chars])
        buckets[:, shift] = hashes & np.uint64(_NUM_BUCKETS - 1)
    valid = remaining_chars[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    # Exclude boundary-marker unigrams, which carry no information about the language.
    valid[offsets[:-1], 0] = valid[offsets[1:] - 1, 0] = False
    return (
        buckets[valid],
        lengths_to_offsets(valid.ravel())[offsets * _MAX_SUBWORD_LENGTH],
    )


def _calibration_mask(targets: np.ndarray) -> np.ndarray:
    """Return a mask of held-out bags, split by document and stratified by language.

    Every language retains at least one training document.
    """
    is_holdout = np.zeros(len(targets), bool)
    for language in np.unique(targets):
        bag_idx = np.flatnonzero(targets == language)
        n_holdout_documents = int(
            len(bag_idx) / len(_BAG_WORDS) * _CALIBRATION_FRACTION
        )
        is_holdout[bag_idx[: n_holdout_documents * len(_BAG_WORDS)]] = True
    return is_holdout


def _fit_logits(
    buckets: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    train_idx: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit embeddings and softmax weights on the bags in `train_idx` and return their product.

    Embeddings are zero-initialized, so unseen subwords contribute zero logits. Sampling is balanced
    across languages, so class priors must be added at prediction time.
    """
    class_counts = np.bincount(targets[train_idx])
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 0.5, (_EMBEDDING_DIM, len(class_counts))).astype(np.float32)
    n_steps = max(_MIN_STEPS, math.ceil(_EPOCHS * len(train_idx) / _BAGS_PER_STEP))
    probs = 1 / (class_counts[targets[train_idx]] * len(class_counts))
    all_sizes = np.diff(offsets)
    for step, bag_idx in enumerate(
        rng.choice(train_idx, (n_steps, _BAGS_PER_STEP), p=probs)
    ):
        sizes = all_sizes[bag_idx]
        inputs = buckets[concat_ranges(offsets[bag_idx], sizes)]
        hidden = (
            reduce_rows(np.add, embeddings[inputs], lengths_to_offsets(sizes))
            / sizes[:, None]
        )
        errors = np.exp(_log_softmax(hidden @ weights))
        errors[np.arange(len(bag_idx)), targets[bag_idx]] -= 1
        errors *= _LEARNING_RATE * (1 - step / n_steps)
        grad = (errors @ weights.T / sizes[:, None]).astype(np.float32)
        flat_idx = inputs[:, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.subtract.at(
            embeddings.ravel(), flat_idx.ravel(), np.repeat(grad, sizes, axis=0).ravel()
        )
        weights -= hidden.T @ errors / len(bag_idx)
    return embeddings @ weights


def _fit_calibration(
    logits: np.ndarray, sizes: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Grid-search for the sharpness and growth that maximize the log-likelihood of `targets`."""
    log_priors = np.log(np.bincount(targets, minlength=logits.shape[1]) + 1)

    def log_likelihood(params: tuple[float, float]) -> float:
        log_probs = _calibrated_log_probs(logits, sizes, *params, log_priors)
        return log_probs[np.arange(len(targets)), targets].sum()

    return max(
        product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 11)), key=log_likelihood
    )


def _calibrated_log_probs(
    logits: np.ndarray,
    sizes: np.ndarray,
    sharpness: float,
    growth: float,
    log_priors: np.ndarray,
) -> np.ndarray:
    return _log_softmax(logits * (sharpness * sizes**growth)[:, None] + log_priors)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
