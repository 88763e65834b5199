"""Shared tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from rollbook.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str, str | None], list[int]]:
    """Return a reference encoder that gets a whole text's token ids directly from the named tokenizer."""
    names = ("byte_bpe_50k.json", "word_bpe_49k.json")
    tokenizers = {name: Tokenizer.from_file(tokenizer_file(name)) for name in names}
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
