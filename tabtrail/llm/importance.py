"""Data selection by importance resampling (DSIR; Xie et al., 2023).

Target and raw text each get a generative model: a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, pmod, xxhash64

from tabtrail.errors import require_setting
from tabtrail.llm.batches import slice_batches
from tabtrail.llm.columns import select_texts
from tabtrail.llm.ngrams import WORD_AND_PUNCTUATION_BYTE_CLASSES, TokenizedBatch
from tabtrail.sources.scratch import materialize

BUCKET_BITS = 16
MAX_BUCKET_BITS = 22
PSEUDO_COUNT = 10
MAX_TARGET_DOCUMENTS = 1_000_000
MAX_SORTED_KEYS = 50_000

_QUANTILE_ERROR = 0.001
_UNIFORM_STEPS = 2**52


def _hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets for all unigrams, then all bigrams. Runs of punctuation count as words."""
    words = TokenizedBatch.scan(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    for start_indices, hashes in map(words.ngrams, (1, 2)):
        yield words.rows[start_indices], (hashes & (n_buckets - 1)).view(np.int64)


def count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches):
            for _, features in _hash_ngram_features(batch["text"], n_buckets):
                counts += np.bincount(features, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        select_texts(docs)
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_buckets)


def select_target_documents(
    docs: DataFrame, ids: DataFrame, limit: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Select documents whose ``doc_id`` is in ``ids``, sampling ``limit`` ids by hash if there are more.

    The limit keeps the ids small enough to broadcast, which avoids shuffling text.
    """
    sampled_ids = (
        ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Estimate the log ratio of target to raw probability for each hash bucket.

    The target model is smoothed by adding ``PSEUDO_COUNT`` to every bucket, and the raw model is mixed with the
    uniform distribution in the same proportion. As a result, n-grams too rare to be expected in the target have
    negligible effect, and an empty target makes every ratio one.
    """
    require_setting(
        1 <= bucket_bits <= MAX_BUCKET_BITS,
        f"bucket_bits must be from 1 to {MAX_BUCKET_BITS}",
    )
    n_buckets = 2**bucket_bits
    target_counts = count_buckets(target, n_buckets)
    raw_counts = count_buckets(raw, n_buckets)
    target_model = target_counts + PSEUDO_COUNT
    raw_model = (
        raw_counts * target_counts.sum() / max(raw_counts.sum(), 1) + PSEUDO_COUNT
    )
    return np.log(target_model / target_model.sum()) - np.log(
        raw_model / raw_model.sum()
    )


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``n_features`` and ``log_weight``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, features = map(
                np.concatenate,
                zip(*_hash_ngram_features(batch["text"], len(log_ratios)), strict=True),
            )
            feature_counts = np.bincount(row_indices, minlength=batch.num_rows)
            log_weights = np.bincount(
                row_indices, log_ratios[features], batch.num_rows
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_features": feature_counts,
                    "log_weight": log_weights,
                }
            )

    return select_texts(docs).mapInArrow(
        score_partition, "doc_id long, n_features long, log_weight double"
    )


def kth_largest(
    df: DataFrame, col_name: str, rank: int, sorted_keys: int = MAX_SORTED_KEYS
) -> float:
    """Return the exact value at a one-based descending ``rank``, or negative infinity if there are too few rows.

    Approximate quantiles narrow the search range until at most ``sorted_keys`` distinct values are left to sort.
    """
    value, n_rows = col(col_name), df.count()
    if rank > n_rows:
        return -np.inf
    while n_rows > sorted_keys:
        quantile = 1 - rank / n_rows
        margin = 2 * _QUANTILE_ERROR + 2 / n_rows
        low, high = df.approxQuantile(
            col_name,
            [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
            _QUANTILE_ERROR,
        )
        n_ge_high, n_gt_low = df.agg(
            count_if(value >= high), count_if(value > low)
        ).first()
        if not n_ge_high < rank <= n_gt_low:
            return high if rank <= n_ge_high else low
        df = df.filter((value > low) & (value < high))
        rank = rank - n_ge_high
        n_rows = n_gt_low - n_ge_high
    return df.orderBy(value.desc()).limit(rank).agg(F.min(value)).first()[0]


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 42
) -> DataFrame:
    """Score every document and select ``k`` by Gumbel top-k sampling.

    Returns ``doc_id``, ``n_features``, ``log_weight``, ``sample_key`` and ``kept``. The noise is derived from a hash
    of the id and the seed, so it is deterministic across reruns and task retries. Rows with equal keys, such as
    duplicates, are kept or rejected together, so a tie at rank ``k`` keeps more than ``k`` rows. A null or empty
    text has weight one, rows with a null id share the same noise, and other columns are ignored.
    """
    require_setting(k >= 0, "k must not be negative")
    uniform = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_UNIFORM_STEPS)) + 0.5
    ) / _UNIFORM_STEPS
    sample_key = col("log_weight") - log(-log(uniform))
    scored = materialize(
        compute_importance_weights(docs, log_ratios).withColumn(
            "sample_key", sample_key
        )
    )
    return scored.withColumn(
        "kept",
        col("sample_key") >= (kth_largest(scored, "sample_key", k) if k else np.inf),
    )
