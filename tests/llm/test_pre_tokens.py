"""Test pre-tokenization against tiktoken's character classes."""

from __future__ import annotations

import pytest
import tiktoken

from tabtrail.llm.pre_tokens import split

ALL_CHARACTERS = "".join(
    chr(code_point)
    for code_point in range(0x110000)
    if not 0xD800 <= code_point < 0xE000
)


@pytest.mark.parametrize(
    ("members", "example"),
    [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n"), (r"[^\s\p{L}\p{N}]", "?")],
)
def test_characters_in_same_class_form_one_pre_token(members, example):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=members, mergeable_ranks=byte_ranks, special_tokens={}
    )
    text = example + bytes(matcher.encode_ordinary(ALL_CHARACTERS)).decode()
    assert list(map(len, split(text))) == [len(text)]


def test_split_preserves_non_bmp_characters():
    pre_tokens = [
        "it",
        "'s",
        " a\U00020000",
        "'",
        "\U00020000s",
        " \U0001d7d87",
        " 😀!",
        " ",
    ]
    assert split("".join(pre_tokens)) == pre_tokens
    assert split("") == []
