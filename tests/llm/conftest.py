"""Fixtures for tokenizers loaded from TOKENIZER_DIR and a seeded random number generator."""

from __future__ import annotations

import random

import pytest
import tokenizers

from voltwarden.llm.byte_bpe import ByteBPE
from voltwarden.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from voltwarden.llm.tokenizing import WordTokenizer, get_vocabulary_path
from voltwarden.operators import skew


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def bpe():
    return ByteBPE.from_file(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture
def word_tokenizer():
    return WordTokenizer(get_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that passes the full text directly to the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        str(get_vocabulary_path(WORD_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the code paths used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
