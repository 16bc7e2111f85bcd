"""Test suffix-array deduplication against a reference that indexes every byte window."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tabtrail.llm import passages
from tabtrail.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from tabtrail.llm.passages import HOT_ANCHOR_THRESHOLD, build_routed_passages
from tabtrail.llm.queries import deduplicated_substrings
from tabtrail.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, sha256, table


def reference_substring_dedup(docs, min_length=50):
    """Return each document's ID, byte count, removed byte count, removed spans and remaining bytes."""
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                != doc_id
            ):
                removed_mask[start : start + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                int(removed_mask.sum()),
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def test_corpus_matches_reference(spark, data_dir, documents):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]))
        for row in reference_substring_dedup(documents)
    ]
    assert_rows(deduplicated_substrings(spark, data_dir), expected)


def test_handles_edge_cases_min_length_boundary_and_empty_input(spark):
    shared = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"<{shared}>"),
        (21, shared),
        (22, f"({shared[:49]})"),
        (23, shared[:25]),
    ]
    docs += [
        (24, shared[25:]),
        (25, f"{shared[::-1]}é"),
        (26, f"{shared[::-1]}è"),
        (27, "x" * 70_000 + prose(3, 900)),
    ]
    assert_rows(
        remove_repeated_substrings(table(spark, docs)), reference_substring_dedup(docs)
    )
    assert remove_repeated_substrings(table(spark, [])).count() == 0


@pytest.mark.parametrize(("length", "crowded_from"), [(9, 3), (13, 256), (2, 2)])
def test_chunked_small_alphabet_texts_match_reference(
    spark, monkeypatch, length, crowded_from
):
    monkeypatch.setattr(passages, "PART_BYTES", 37)
    rng = random.Random(length)
    docs = [
        (doc_id, "".join(rng.choices("aabé", k=rng.randrange(120))))
        for doc_id in range(120)
    ]
    assert_rows(
        remove_repeated_substrings(table(spark, docs), length, crowded_from),
        reference_substring_dedup(docs, length),
    )


def test_shared_boilerplate_does_not_cause_route_skew(spark):
    boilerplate = (
        " all rights are reserved by the publisher of this page, now and for ever "
    )
    docs = [
        (doc_id, prose(doc_id, 10) + boilerplate + prose(-doc_id, 10))
        for doc_id in range(1, 3001)
    ]

    def get_max_route_size(hot_threshold):
        distinct_df = (
            build_routed_passages(table(spark, docs), 50, hot_threshold)
            .select("route", "passage")
            .distinct()
        )
        return distinct_df.groupBy("route").count().agg({"count": "max"}).first()[0]

    assert get_max_route_size(10_000) > 10 * HOT_ANCHOR_THRESHOLD
    assert get_max_route_size(HOT_ANCHOR_THRESHOLD) < 2 * HOT_ANCHOR_THRESHOLD


@pytest.mark.parametrize("limit", [1, 4, 20])
def test_lcp_array_matches_common_prefix_lengths(limit):
    rng = random.Random(limit)
    for text in [
        b"a",
        b"aaaa",
        b"banana",
        b"abcabc" * 9,
        *(bytes(rng.choices(b"ab\xff", k=200)) for _ in range(20)),
    ]:
        data = np.frombuffer(text, np.uint8)
        order = sort_rotations(data, limit)
        prefixes = [(text * 41)[start : start + limit] for start in order]
        assert prefixes == sorted(prefixes)
        lcp_lengths = [
            len(os.path.commonprefix(pair))
            for pair in zip(prefixes, prefixes[1:], strict=False)
        ]
        assert compute_lcp_array(data[order - 1], limit).tolist() == [0, *lcp_lengths]
