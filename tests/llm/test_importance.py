"""Test importance resampling: held-out accuracy, sampling probabilities and exact top-k selection."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabtrail.llm.importance import (
    fit_log_ratios,
    compute_importance_weights,
    kth_largest,
    resample,
    select_target_documents,
)
from tabtrail.llm.ngrams import WORD_AND_PUNCTUATION_BYTE_CLASSES, TokenizedBatch
from tabtrail.llm.queries import read_corpus_table, importance_sample
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_rows, table


def test_weights_rank_held_out_documents_by_quality(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        select_target_documents(
            docs_df, labels_df.filter("quality = 1 AND doc_id % 3 > 0")
        ),
        docs_df,
    )
    held_out = (
        compute_importance_weights(docs_df, log_ratios)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    pos_weights, neg_weights = (
        np.array([row.log_weight for row in held_out if row.quality == label])
        for label in (1, 0)
    )
    assert (pos_weights[:, None] > neg_weights).mean() > 0.9


def test_samples_high_quality_documents_at_positive_label_rate(
    spark, data_dir, documents
):
    quality_by_id = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    kept_by_id = dict(
        importance_sample(spark, data_dir).select("doc_id", "kept").collect()
    )
    assert len(kept_by_id) == len(documents)
    assert sum(kept_by_id.values()) == np.ceil(
        np.mean(list(quality_by_id.values())) * len(documents)
    )
    assert (
        np.mean(
            [kept_by_id[doc_id] == label for doc_id, label in quality_by_id.items()]
        )
        > 0.95
    )


@pytest.mark.parametrize("width", [1, 2, 3])
def test_ngrams_map_one_to_one_to_hashes(documents, width):
    texts = ["", "a", "?!", *(text for _, text in documents[:40]), "", "A b"]
    tokenized = [
        re.findall(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", text.encode().lower())
        for text in texts
    ]
    ngrams = [
        tuple(words[start : start + width])
        for words in tokenized
        for start in range(len(words) - width + 1)
    ]
    hashes = (
        TokenizedBatch.scan(
            pa.array(["cut off", *texts])[1:], WORD_AND_PUNCTUATION_BYTE_CLASSES
        )
        .ngrams(width)[1]
        .tolist()
    )
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_samples_documents_in_proportion_to_weight(spark):
    heavy_bucket, light_bucket = (
        TokenizedBatch.scan(pa.array(["heavy light"])).hashes % 2**16
    )
    log_ratios = np.zeros(2**16)
    log_ratios[[heavy_bucket, light_bucket]] = np.log([3, 1])
    docs_df = table(
        spark,
        [(doc_id, "heavy" if doc_id % 2 else "light") for doc_id in range(20_000)],
    )
    heavy_flags = [
        row.doc_id % 2
        for row in resample(docs_df, log_ratios, 800).filter("kept").collect()
    ]
    assert len(heavy_flags) == 800
    assert np.mean(heavy_flags) == pytest.approx(0.75, abs=0.05)


def test_kth_largest_is_exact_with_ties(spark):
    rng = random.Random(2)
    values = sorted(
        [rng.gauss(0, 1) for _ in range(4000)] + [0.25] * 2000, reverse=True
    )
    df = table(spark, [(value,) for value in values], "value double")
    for rank in (1, 777, 2500, 5000, 6000):
        assert kth_largest(df, "value", rank, sorted_keys=10) == values[rank - 1]
    assert kth_largest(df, "value", 6001) == -np.inf


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    empty_df = table(spark, [])
    results = resample(
        docs_df, fit_log_ratios(docs_df.filter("doc_id = 9"), docs_df), 1
    ).collect()
    assert len(results) == len(EDGE_CASE_DOCUMENTS)
    assert [row.doc_id for row in results if row.kept] == [9]
    assert {
        (row.n_features, row.log_weight) for row in results if row.doc_id in (1, 2, 3)
    } == {(0, 0.0)}
    assert len({row for row in results if row.doc_id == 6}) == 1
    zero_log_ratios = fit_log_ratios(empty_df, empty_df)
    assert not zero_log_ratios.any()
    assert (
        resample(empty_df, zero_log_ratios, 5).count()
        == resample(docs_df, zero_log_ratios, 0).filter("kept").count()
        == 0
    )
    assert (
        select_target_documents(docs_df, docs_df.filter("doc_id > 6"), limit=2).count()
        == 2
    )
