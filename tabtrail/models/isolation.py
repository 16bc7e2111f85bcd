"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous sessions take fewer random splits to isolate.

As the algorithm specifies, each of the ``n_trees`` trees is built from up to ``max_samples`` sessions. A single
pass samples the whole table independently for every tree, and the fixed-size forest then scores every session.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabtrail.errors import ModelError, require_setting
from tabtrail.models.passes import (
    Batch,
    MultiPassAggregator,
    Sums,
    lot,
    derive_uniforms,
    to_numpy,
)
from tabtrail.operators.sessions import SESSION_KEY

# The score of a session whose path length equals the expected path length.
ANOMALY_THRESHOLD = 0.5


def expected_depth(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * sum(1 / term for term in range(1, size)) - 2 * (size - 1) / size
        if size > 1
        else 0.0
    )


def _build_tree(points: np.ndarray, height: int, rng: np.random.Generator) -> Batch:
    """Build an isolation tree in heap layout. Leaves route all points left, so every path ends at the last level."""
    feature = np.zeros(2**height, dtype=np.int32)
    threshold = np.full(2**height, np.inf)
    depth = np.zeros(2**height)
    stack = [(1, 0, points)]
    while stack:
        node, level, node_points = stack.pop()
        splittable_features = (
            np.flatnonzero(np.ptp(node_points, axis=0))
            if len(node_points) and level < height
            else []
        )
        if not len(splittable_features):
            depth[(node << (height - level)) - 2**height] = level + expected_depth(
                len(node_points)
            )
            continue
        feature[node] = rng.choice(splittable_features)
        values = node_points[:, feature[node]]
        threshold[node] = rng.uniform(values.min(), values.max())
        goes_right = values > threshold[node]
        stack += [
            (2 * node, level + 1, node_points[~goes_right]),
            (2 * node + 1, level + 1, node_points[goes_right]),
        ]
    return {"feature": feature, "threshold": threshold, "depth": depth}


def _mean_depth(forest: Batch, height: int, vectors: np.ndarray) -> np.ndarray:
    row_indices = np.arange(len(vectors))
    total_depth = np.zeros(len(vectors))
    for feature, threshold, depth in zip(
        forest["feature"], forest["threshold"], forest["depth"], strict=True
    ):
        node = np.ones(len(vectors), dtype=np.int64)
        for _ in range(height):
            node = 2 * node + (vectors[row_indices, feature[node]] > threshold[node])
        total_depth += depth[node - 2**height]
    return total_depth / len(forest["depth"])


def anomaly_scores(
    vectors: DataFrame,
    feature_names: Sequence[str],
    n_trees: int = 100,
    max_samples: int = 256,
    threshold: float = ANOMALY_THRESHOLD,
    seed: int = 42,
) -> DataFrame:
    """Score each session in a materialized table of standardised ``features``.

    Returns ``anomaly_score`` (0 to 1), ``is_anomaly`` and ``most_unusual_feature``, which names the feature
    furthest from the mean across all devices as a rough explanation of the score.
    """
    require_setting(
        n_trees >= 1 and max_samples >= 2,
        "a forest needs at least one tree of at least two rows",
    )
    vectors = vectors.select(*SESSION_KEY, "features")
    n_sessions = vectors.count()
    if n_sessions < 2:
        raise ModelError("anomaly scores need at least two sessions")
    sample_size = min(max_samples, n_sessions)
    height = math.ceil(math.log2(sample_size))

    def compute_sampling_keys(batch: Batch) -> Sums:
        return {i: derive_uniforms(batch["lot"], i) for i in range(n_trees)}

    samples = MultiPassAggregator(
        vectors.select("features", lot(SESSION_KEY, seed).alias("lot"))
    ).draw(compute_sampling_keys, sample_size)
    trees = [
        _build_tree(samples[i], height, np.random.default_rng([seed, i]))
        for i in range(n_trees)
    ]
    forest = {name: np.stack([tree[name] for tree in trees]) for name in trees[0]}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = to_numpy(batch["features"])
            scores = 2 ** (
                -_mean_depth(forest, height, features) / expected_depth(sample_size)
            )
            top_features = pa.array(feature_names).take(np.abs(features).argmax(axis=1))
            columns = {
                "anomaly_score": scores,
                "is_anomaly": scores > threshold,
                "most_unusual_feature": top_features,
            }
            yield pa.record_batch({name: batch[name] for name in SESSION_KEY} | columns)

    score_schema = (
        "anomaly_score double, is_anomaly boolean, most_unusual_feature string"
    )
    return vectors.mapInArrow(
        score_batches, f"device_id bigint, session_id bigint, {score_schema}"
    )
