"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabtrail.llm.components import connected_components
from tabtrail.llm.queries import near_duplicate_groups
from tabtrail.llm.simhash import Chain, group_fingerprints, simhash_groups
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, split_words, table


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the component ID for each (document ID, unsigned fingerprint) pair."""
    bits = np.array([bits for _, bits in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(
        [2**62 if doc_id is None else doc_id for doc_id, _ in fingerprints]
    )
    while (
        (min_labels := np.where(adjacency, labels, 2**62).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def reference_simhash_dedup(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    rows = zip(
        fingerprints, reference_connected_components(fingerprints, 2), strict=True
    )
    return [
        (doc_id, f"{bits:016x}", root, doc_id != root) for (doc_id, bits), root in rows
    ]


def test_corpus_matches_reference(spark, data_dir, documents):
    assert_rows(
        near_duplicate_groups(spark, data_dir), reference_simhash_dedup(documents)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, "two WORDS"),
        (21, "TWO\twords "),
        (22, "ha " * 70_000),
    ]
    assert_rows(simhash_groups(table(spark, docs)), reference_simhash_dedup(docs))
    assert simhash_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_chains_cover_all_pairs_within_hamming_distance(distance):
    chains = Chain(0).refine(distance)
    for bit_positions in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bit_positions)
        assert any(
            not diff_mask & chain.equal
            and all(
                (diff_mask & mask).bit_count() <= max_bits
                for mask, max_bits in chain.prefixes
            )
            for chain in chains
        )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(2, 60), (3, 1024), (0, 1024)])
def test_bucket_splitting_preserves_components_in_dense_clusters(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = [
        (
            doc_id,
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 7))),
        )
        for doc_id in rng.sample(range(10_000), 1200)
    ]
    signed_rows = [(doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints]
    groups_df = group_fingerprints(
        create_local_dataframe(spark, signed_rows, "doc_id long, bits long"),
        distance,
        bucket_rows,
    )
    expected = [
        (doc_id, root)
        for (doc_id, _), root in zip(
            fingerprints,
            reference_connected_components(fingerprints, distance),
            strict=True,
        )
    ]
    assert_rows(groups_df.select("doc_id", "component_id"), expected)


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (900, node) for node in range(100, 400)
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in (*range(101, 400), 900)
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "high long, low long")
        ),
        expected,
    )
