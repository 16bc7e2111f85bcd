"""Test the prefix-filtered contamination join against a brute-force sliding window search."""

from __future__ import annotations

import random
from collections import defaultdict

from tabtrail.llm.decontamination import PLAIN_WORD, find_contamination
from tabtrail.llm.queries import benchmark_contamination
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    prose,
    read_rows,
    sha256,
    split_words,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(docs, items):
    """Return each document's ID, word count, matched word count and matching benchmark item IDs."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, True, PLAIN_WORD)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[tuple(words[start : start + 10])].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    results = []
    for doc_id, text in docs:
        words = split_words(text, True, PLAIN_WORD)
        hit_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if (window := tuple(words[start : start + size])) in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids - {None}))
        )
    return results


def run_contamination_check(spark, docs, items, **options):
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), **options
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids")


def test_corpus_matches_reference(spark, data_dir, documents):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(
            documents, read_rows(data_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_contamination(spark, data_dir), expected)


def test_matches_reference_when_all_shingles_are_frequent(spark):
    rng = random.Random(4)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    docs = [(doc_id, generate_text(rng.randrange(40))) for doc_id in range(150)]
    items = [(item_id, generate_text(rng.randrange(6, 16))) for item_id in range(15)]
    assert_rows(
        run_contamination_check(spark, docs, items),
        reference_contamination(docs, items),
    )


def test_handles_edge_cases_and_empty_input(spark):
    passage = prose(1, 30).upper().replace("É", "é")
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE."),
        (4, "la la"),
        (4, "la la"),
        (10, passage),
        (None, "no break"),
    ]
    assert_rows(
        run_contamination_check(spark, EDGE_CASE_DOCUMENTS, items),
        reference_contamination(EDGE_CASE_DOCUMENTS, items),
    )
    assert_rows(run_contamination_check(spark, [(1, "a b")], []), [(1, 2, 0, [])])
    assert run_contamination_check(spark, [], items).count() == 0


def test_lower_min_containment_extends_prefix_and_allows_one_substitution(spark):
    words = [f"w{i}" for i in range(10)]
    docs = [
        (i, " ".join(["x", *words[:i], "other", *words[i + 1 :]])) for i in range(10)
    ]
    docs.append((10, "w0 w1 other w3 w4 w5 w6 other w8 w9"))
    expected = [(i, 11, 10, [1]) for i in range(10)] + [(10, 10, 0, [])]
    assert_rows(
        run_contamination_check(
            spark, docs, [(1, " ".join(words))], min_containment=5 / 8
        ),
        expected,
    )
