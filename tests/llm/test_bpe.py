"""Test tree-reduced BPE against tiktoken and check that round trips are lossless."""

from __future__ import annotations

import random

import pytest

from tabtrail.errors import MissingInputError, SettingError
from tabtrail.llm.bpe import TreeCodec, decode_documents, encode_documents, read_ranks
from tabtrail.llm.queries import token_round_trips
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_edge_case_text,
    sha256,
    table,
)


def test_corpus_matches_tiktoken_and_round_trips(
    spark, data_dir, documents, tiktoken_ids
):
    encoded = [(doc_id, tiktoken_ids(text), text) for doc_id, text in documents]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows(token_round_trips(spark, data_dir), expected)


@pytest.mark.parametrize("leaf_size", [1, 2, 3, 7, 64])
def test_token_ids_are_independent_of_leaf_size(vocabulary, tiktoken_ids, leaf_size):
    codec = TreeCodec(vocabulary.value, leaf_size)
    rng = random.Random(leaf_size)
    repetitive_texts = [
        "a" * 333,
        " " * 130 + "x",
        "=" * 257,
        "ab" * 99 + "c",
        "1234567890" * 20,
        "語" * 75,
    ]
    texts = repetitive_texts + [
        generate_edge_case_text(rng, rng.randrange(40)) for _ in range(400)
    ]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == tiktoken_ids(text), text
        assert codec.decode(ids) == text.encode()


def test_join_is_associative_with_empty_text_as_identity(vocabulary):
    codec = TreeCodec(vocabulary.value)
    rng = random.Random(0)
    for _ in range(500):
        texts = [generate_edge_case_text(rng, rng.randrange(4)) for _ in range(3)]
        a, b, c, expected = (
            codec.reduce(codec.leaves(text)) for text in (*texts, "".join(texts))
        )
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )


def test_handles_edge_cases_and_empty_input(spark, vocabulary, tiktoken_ids):
    docs = [*EDGE_CASE_DOCUMENTS, (20, "<|endoftext|>")]
    decoded_df = decode_documents(
        encode_documents(table(spark, docs), vocabulary), vocabulary
    )
    assert_rows(
        decoded_df,
        [(doc_id, tiktoken_ids(text), (text or "").encode()) for doc_id, text in docs],
    )
    assert (
        decode_documents(
            encode_documents(table(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    partial_utf8_id = vocabulary.value[b"\xc3"]
    rows = [(1, None), (2, [-1]), (3, [10**6]), (4, [None]), (5, [partial_utf8_id])]
    decoded_df = decode_documents(
        table(spark, rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert_rows(
        decoded_df.drop("token_ids"),
        [(1, b""), (2, None), (3, None), (4, None), (5, b"\xc3")],
    )


def test_rejects_missing_or_incomplete_rank_files(tmp_path):
    with pytest.raises(MissingInputError):
        read_ranks(str(tmp_path / "absent"))
    (tmp_path / "short").write_text("YQ== 0\n")
    with pytest.raises(SettingError, match="every byte"):
        read_ranks(str(tmp_path / "short"))
