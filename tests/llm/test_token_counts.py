"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random

import pytest

from tabtrail.llm import bitmaps, token_counts
from tabtrail.llm.bpe import PreTokenEncoder
from tabtrail.llm.pre_tokens import split
from tabtrail.llm.queries import tokens_after_line_dedup
from tabtrail.llm.token_counts import (
    Edit,
    SegmentTree,
    apply_edits,
    count_tokens,
    splice,
)
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_edge_case_text, prose, table
from tests.llm.test_line_dedup import reference_line_dedup

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


def test_corpus_counts_match_tiktoken_before_and_after_line_dedup(
    spark, data_dir, documents, tiktoken_ids
):
    rows = zip(documents, reference_line_dedup(documents), strict=True)
    expected = [
        (doc_id, len(tiktoken_ids(text)), len(tiktoken_ids(deduped)))
        for (doc_id, text), (_, deduped, _) in rows
    ]
    assert_rows(
        tokens_after_line_dedup(spark, data_dir).select(
            "doc_id", "n_tokens", "n_tokens_after"
        ),
        expected,
    )


def test_saturated_edited_id_bitmap_does_not_affect_results(
    spark, monkeypatch, vocabulary, tiktoken_ids
):
    monkeypatch.setattr(bitmaps, "MAX_BITS", 64)
    counts_df = count_tokens(
        table(spark, [(doc_id, "one two") for doc_id in range(300)]), vocabulary
    )
    edited_df = apply_edits(
        counts_df,
        table(spark, [(doc_id, 3, 7, None) for doc_id in range(100)], EDITS_SCHEMA),
        vocabulary,
    )
    expected = [
        (doc_id, len(tiktoken_ids("one" if doc_id < 100 else "one two")))
        for doc_id in range(300)
    ]
    assert_rows(edited_df.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize("leaf_pieces", [1, 3, 64])
def test_segment_tree_counts_match_tiktoken_after_random_edits(
    monkeypatch, vocabulary, tiktoken_ids, leaf_pieces
):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", leaf_pieces)
    encoder = PreTokenEncoder(vocabulary.value)
    rng = random.Random(leaf_pieces)
    for _ in range(300):
        text = generate_edge_case_text(rng, rng.choice([0, 1, 10, 150]))
        tree = SegmentTree.build(split(text), encoder)
        for _ in range(6):
            starts = [
                rng.randrange(-1, len(text) + 2) for _ in range(rng.randrange(1, 5))
            ]
            sizes = [0, 0, 1, 2, 40]
            raw_edits = [
                Edit(
                    start,
                    start + rng.choice(sizes),
                    generate_edge_case_text(rng, rng.choice(sizes)),
                )
                for start in starts
            ]
            text, edits = splice(text, raw_edits)
            tree.update(text, edits, encoder)
            assert (tree.chars[1], tree.n_tokens) == (
                len(text),
                len(tiktoken_ids(text)),
            )


def test_successive_edits_reuse_stored_trees_and_reencode_only_nearby_text(
    spark, vocabulary, tiktoken_ids
):
    text = prose(1, 20_000)
    first_edits_df = table(
        spark, [(1, 100, 110, "new words"), (1, 90_000, 90_000, " more")], EDITS_SCHEMA
    )
    edited_df = apply_edits(
        count_tokens(table(spark, [(1, text)]), vocabulary), first_edits_df, vocabulary
    )
    (row,) = apply_edits(
        edited_df, table(spark, [(1, 50_000, 50_003, None)], EDITS_SCHEMA), vocabulary
    ).collect()
    intermediate_text = (
        text[:100] + "new words" + text[110:90_000] + " more" + text[90_000:]
    )
    assert row.text == intermediate_text[:50_000] + intermediate_text[50_003:]
    assert (row.n_tokens_before, row.n_tokens) == (
        len(tiktoken_ids(intermediate_text)),
        len(tiktoken_ids(row.text)),
    )
    assert 0 < row.n_reencoded_chars < 1000


def test_handles_edge_cases_invalid_edits_and_empty_input(
    spark, vocabulary, tiktoken_ids
):
    edits = [
        (1, 5, 9, "from nothing"),
        (4, -3, 1, "Go"),
        (4, -3, 1, "Go"),
        (4, 0, 2, "n"),
        (10, 50_000, 50_000, " "),
    ]
    edits += [
        (6, 0, 10**9, ""),
        (2, None, 1, "ignored"),
        (None, 0, 1, "ignored"),
        (99, 0, 1, "ignored"),
    ]
    edited_text_by_id = {
        1: "from nothing",
        4: "Gone",
        6: "",
        10: "x" * 50_000 + " " + "x" * 50_000,
    }
    edited_df = apply_edits(
        count_tokens(table(spark, EDGE_CASE_DOCUMENTS), vocabulary),
        table(spark, edits, EDITS_SCHEMA),
        vocabulary,
    )
    expected_docs = [
        (doc_id, edited_text_by_id.get(doc_id, text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        edited_df.select("doc_id", "text", "n_tokens"),
        [(*doc, len(tiktoken_ids(doc[1]))) for doc in expected_docs],
    )
    assert (
        apply_edits(
            count_tokens(table(spark, []), vocabulary),
            table(spark, [], EDITS_SCHEMA),
            vocabulary,
        ).count()
        == 0
    )
