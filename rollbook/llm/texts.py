"""Split batches of UTF-8 text into words without allocating a Python object per word."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from rollbook.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    bytes_and_offsets,
    mix64,
    slices_by_size,
    concat_ranges,
)

SLICE_BYTES = 1 << 20

# Character classes, ordered so that a single comparison selects letters or alphanumerics.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, SPACE, NEWLINE = CLASSES = range(8)

_BYTES_PER_ROW = 64
_FIRST_LEAD_BYTE = 0xC0


def text_or_empty(text: str | Column = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each to bound a task's working memory."""
    yield from slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, target_bytes
    )
    # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], target_bytes):
            yield batch[rows]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    `starts` and `ends` are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def folded_vocabulary(self) -> pa.Array:
        """Return the vocabulary, NFKC-normalized and lowercased."""
        return pc.utf8_lower(pc.utf8_normalize(self.vocabulary, "NFKC"))

    def hashes(self, terms: pa.Array) -> np.ndarray:
        """Return a 64-bit hash per word; `terms` holds the string for each vocabulary entry."""
        digests = map(xxhash.xxh3_64_intdigest, terms.view(pa.binary()).to_numpy(False))
        return np.fromiter(digests, np.uint64, len(terms))[self.codes]


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer: text `i` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string array, treating nulls as empty strings."""
        return cls(*bytes_and_offsets(texts))

    def classes(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytes(
            _classify_character(chr(code)) for code in range(128)
        ).ljust(256, b"\0")
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii_idx]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codes, inverse = np.unique(code_points, return_inverse=True)
        code_classes = np.array(
            [_classify_character(chr(code)) for code in unique_codes.tolist()], np.uint8
        )
        classes[non_ascii_idx] = code_classes[inverse][
            np.cumsum(encoded >= _FIRST_LEAD_BYTE) - 1
        ]
        return classes

    def words(self, mask: np.ndarray, breaks: np.ndarray | None = None) -> Words:
        """Extract maximal runs of bytes selected by `mask`, split at text boundaries and `breaks`."""
        continues_word = np.zeros(len(mask) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[self.bounds] = False
        if breaks is not None:
            continues_word[breaks] = False
        starts = np.flatnonzero(mask & ~continues_word[:-1])
        ends = np.flatnonzero(mask & ~continues_word[1:]) + 1
        dict_array = binary_array(
            self.data[mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = dict_array.dictionary.view(pa.string())
        codes = dict_array.indices.to_numpy()
        return Words(
            vocabulary, codes, np.searchsorted(starts, self.bounds), starts, ends
        )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of `size` words; return the hashes and their per-text offsets.

    With `keep_short`, a text with at least one word but fewer than `size` yields a single hash of
    all its words.
    """
    n_words = np.diff(offsets)
    # Zero-pad each text so that its last n-gram cannot overlap the next text.
    starts = offsets[:-1] + size * np.arange(len(n_words))
    padded = np.zeros(len(hashes) + size * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = hashes
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(n_words - size + 1, (n_words > 0) & keep_short)
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character in ".!?…。！？":
        return STOP
    return PAUSE if character in ",;:'\"()-–—‘’“”«»、，" else SYMBOL
