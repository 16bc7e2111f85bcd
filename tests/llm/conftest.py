"""Shared corpus and tokenizer fixtures."""

from __future__ import annotations

import os

import pytest
import tiktoken

from tabtrail.llm.queries import load_multilingual_vocabulary
from tests.llm.corpora import read_rows

# The pre-tokenization regex published with the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def documents(data_dir) -> list[tuple[int, str]]:
    return read_rows(data_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_multilingual_vocabulary(spark, os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    """Return a function that encodes text to token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.value,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
