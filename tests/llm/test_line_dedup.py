"""Test line deduplication against a sequential, single-pass reference implementation."""

from __future__ import annotations

import random

from tabtrail.llm.line_dedup import remove_repeated_lines, repeated_line_edits
from tabtrail.llm.queries import deduplicated_lines
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table


def reference_line_dedup(docs, window_size=3):
    """Return each document's ID, deduplicated text and removed line count."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = "\n".join(lines[start : start + window_size])
            if window in seen and window.strip():
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id] = (
            doc_id,
            deduped_text if removed_indices else text,
            len(removed_indices),
        )
    return [results[doc_id] for doc_id, _ in docs]


def run_line_dedup(spark, docs, window_size=3):
    return remove_repeated_lines(table(spark, docs), window_size).select(
        "doc_id", "text", "n_removed_lines"
    )


def test_corpus_matches_reference(spark, data_dir, documents):
    assert_rows(
        deduplicated_lines(spark, data_dir).drop("n_lines"),
        reference_line_dedup(documents),
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    docs = [
        (2, "x\na\nb\nc\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "p\nq\nr\ns\np\nq\nr"),
    ]
    assert_rows(
        run_line_dedup(spark, docs),
        [(1, "a\nb\nc\nd", 0), (2, "x\ny\na\nb", 4), (3, "p\nq\nr\ns", 3)],
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows(
        run_line_dedup(spark, EDGE_CASE_DOCUMENTS),
        reference_line_dedup(EDGE_CASE_DOCUMENTS),
    )
    assert run_line_dedup(spark, []).count() == 0


def test_applying_edits_reproduces_deduplicated_text(spark):
    rng = random.Random(5)
    docs = [
        (
            i,
            "\n".join(
                rng.choices(["a", "é😀", "", "c c", "d", "e", "f"], k=rng.randrange(9))
            ),
        )
        for i in range(60)
    ]
    expected = reference_line_dedup(docs, 2)
    assert_rows(run_line_dedup(spark, docs, 2), expected)
    text_by_id = dict(docs)
    for doc_id, start, end, _ in sorted(
        repeated_line_edits(table(spark, docs), 2).collect(), reverse=True
    ):
        text_by_id[doc_id] = text_by_id[doc_id][:start] + text_by_id[doc_id][end:]
    assert text_by_id == {doc_id: text for doc_id, text, _ in expected}
