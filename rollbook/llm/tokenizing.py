"""Tokenize texts with a cache, so that each distinct word is tokenized only once.

Common byte-level tokenizers pre-tokenize on spaces and punctuation and never merge across those
boundaries. Splitting a text there and looking up each fragment's token ids gives the same result as
encoding the full text, at a fraction of the cost. Other tokenizers fall back to full texts.
"""

import json
import os
import re
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    bytes_and_offsets,
    concat_ranges,
)
from rollbook.llm.texts import Texts

ENCODE_BYTES = 2 << 20
REMEMBERED_FRAGMENTS = 1_200_000
REMEMBERED_IDS = 6_000_000

_FRAGMENTS_PER_CALL = 1024

# The split pattern of byte-level tokenizers that mark word ends and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters that neither compose nor decompose under normalization.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įĹ-žΑ-ΡΣ-Ωά-ώЀ-џ]"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use on executors, together with its end-of-document token id.

    The vocabulary is broadcast, so only the driver reads the file. Each Python worker reuses its
    copy across tasks, along with a bounded cache of tokenized fragments.
    """

    shared: Broadcast
    end_id: int
    by_fragment: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ) -> "Encoder":
        """Load a ``tokenizers`` JSON file with padding and truncation disabled.

        With `special_as_text`, special token strings in the input are encoded as ordinary text.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        state = SimpleNamespace(
            tokenizer=tokenizer, special_as_text=special_as_text, memo=None
        )
        by_fragment = _supports_fragment_splitting(json.loads(tokenizer.to_str()))
        return cls(spark.sparkContext.broadcast(state), end_id, by_fragment)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text and append `end_id`; return little-endian uint32 ids and offsets."""
        batch = Texts.of(texts)
        fragment_offsets = (
            _fragment_offsets(batch) if self.by_fragment else np.unique(batch.bounds)
        )
        fragments = binary_array(batch.data, fragment_offsets).dictionary_encode()
        encoded = self._memo().look_up(fragments.dictionary).take(fragments.indices)
        data, byte_offsets = bytes_and_offsets(encoded)
        ids = data.view("<u4")
        offsets = (
            byte_offsets[np.searchsorted(fragment_offsets, batch.bounds)]
            // ids.itemsize
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _memo(self) -> "_Memo":
        state = self.shared.value
        if state.memo is None or state.memo.used > REMEMBERED_IDS:
            state.tokenizer.encode_special_tokens = state.special_as_text
            state.memo = _Memo(state.tokenizer, self.by_fragment)
        return state.memo


class _Memo:
    """A direct-mapped cache of fragment token ids, keyed by 128-bit hash. Slot collisions evict."""

    def __init__(self, tokenizer: Tokenizer, by_fragment: bool) -> None:
        self.tokenizer = tokenizer
        self.by_fragment = by_fragment
        # Each slot holds both halves of a hash, then the offset and length of its ids in the pool.
        self.slots = np.zeros((REMEMBERED_FRAGMENTS, 4), np.int64)
        self.pool = np.zeros(0, "<u4")
        self.used = 0
        self.spellings = _build_translation_table(tokenizer) if by_fragment else {}

    def look_up(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as bytes, tokenizing and caching any misses."""
        digests = b"".join(map(xxhash.xxh3_128_digest, fragments.to_numpy(False)))
        hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
        slot_idx = hashes[:, 0] % len(self.slots)
        entries = self.slots.take(slot_idx, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != hashes[:, 0]) | (entries[:, 1] != hashes[:, 1])
        )
        texts = fragments.take(misses).cast(pa.string())
        is_word = pc.match_substring_regex(texts, f"^ ?{_LETTER}+$").to_numpy(False)
        is_plain = is_word & self.by_fragment
        for mask, tokenize in (
            (is_plain, self._plain_word_ids),
            (~is_plain, self._fragment_ids),
        ):
            indices, words = misses[mask], texts.filter(mask)
            for batch_start in range(0, len(words), _FRAGMENTS_PER_CALL):
                batch = slice(batch_start, batch_start + _FRAGMENTS_PER_CALL)
                ids, lengths = tokenize(words[batch])
                starts = self._store(ids) + lengths_to_offsets(lengths)[:-1]
                entries[indices[batch]] = np.column_stack(
                    [hashes[indices[batch]], starts, lengths]
                )
        self.slots[slot_idx[misses]] = entries[misses]
        return binary_array(
            self.pool[concat_ranges(entries[:, 2], entries[:, 3])],
            lengths_to_offsets(entries[:, 3]),
        )

    def _fragment_ids(self, fragments: pa.Array) -> tuple[list[int], np.ndarray]:
        texts = fragments.to_numpy(False).tolist()
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, int), minlength=len(fragments)
        )

    def _plain_word_ids(self, words: pa.Array) -> tuple[list[int], np.ndarray]:
        """Tokenize single words (letters with an optional leading space) directly with the model."""
        translated = (
            "\n".join(words.to_numpy(False)).translate(self.spellings).split("\n")
        )
        tokens = list(map(self.tokenizer.model.tokenize, translated))
        return [token.id for word in tokens for token in word], np.fromiter(
            map(len, tokens), int
        )

    def _store(self, ids: list[int]) -> int:
        start, end = self.used, self.used + len(ids)
        if end > len(self.pool):
            self.pool = np.resize(self.pool, end * 3 // 2)
        self.pool[start:end], self.used = ids, end
        return start


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each `_LETTER`, and a leading space, to its normalized, pre-tokenized form."""

    def pre_tokenize(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        [(pre_token, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return pre_token

    letters = re.findall(_LETTER, "".join(map(chr, range(0x500))))
    return str.maketrans(
        {letter: pre_tokenize(letter) for letter in letters}
        | {" ": pre_tokenize(" a")[:-1]}
    )


def _fragment_offsets(texts: Texts) -> np.ndarray:
    """Return fragment offsets: text boundaries and positions that no token can span.

    Splits occur before a space with non-whitespace on at least one side, around a newline between
    visible characters, and between a letter and a digit or most ASCII punctuation.
    """
    data = texts.data
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_line_end = is_visible[:-1] & (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_line_end
        | (is_visible[:-1] & is_space[1:])
        | (is_letter[:-1] & (data[1:] <= ord(";")))
    )
    is_boundary[2:-1] |= is_line_end[:-1] & is_visible[2:]

    space_idx = np.flatnonzero(is_space[1:] & ~is_visible[:-1]) + 1
    space_idx = space_idx[~np.isin(space_idx + 1, texts.bounds)]
    next_bytes = data[space_idx + 1]
    is_boundary[
        space_idx[(next_bytes > 0x20) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)]
    ] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _supports_fragment_splitting(config: dict) -> bool:
    """Return whether splitting at `_fragment_offsets` is known to preserve a tokenizer's output."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return [] if stage is None else stage.get(key, [stage])

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        is_supported = step["type"] == "ByteLevel" and not step["add_prefix_space"]
        return is_supported and step["use_regex"] == use_regex

    def is_safe_normalizer(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace

    def is_safe_added_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        content = token["content"]
        is_single_fragment = len(
            _fragment_offsets(Texts.of(pa.array([content])))
        ) == 2 and content.split() == [content]
        return is_single_fragment and not is_context_sensitive and not content.isalpha()

    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [single_step]:
            splits_words = is_byte_level(single_step, use_regex=True)
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            second_step,
        ]:
            splits_words = pattern == _WORD_PATTERN and is_byte_level(
                second_step, use_regex=False
            )
        case _:
            splits_words = False
    return (
        splits_words
        and not config["model"].get("dropout")
        and all(map(is_safe_normalizer, get_steps(config["normalizer"], "normalizers")))
        and all(map(is_safe_added_token, config["added_tokens"]))
    )
