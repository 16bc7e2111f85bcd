"""Clustering quality metrics. All distances are Euclidean.

Inertia and the Davies-Bouldin and Calinski-Harabasz indices are exact. The silhouette would require all pairwise
distances, so it is estimated in two steps. First, every vector gets a proxy silhouette from its root mean square
distance to each cluster, computed exactly from the cluster's mean and variance. Then, vectors sampled from each
cluster (probes) get their exact silhouette against all vectors, and their mean residual corrects the proxy. The
sample grows until three standard errors are within the error tolerance for every cluster. The result is exact for
any cluster that is fully sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabtrail.errors import ModelError
from tabtrail.models.passes import Batch, MultiPassAggregator, Sums, lot
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.sources.tables import create_local_dataframe

SILHOUETTE_ERROR = 0.02

_STANDARD_ERRORS = 3
_PROBE_BATCH_SIZE = 256

# Residual standard deviation assumed when sizing the initial sample; several times the typical value.
_FIRST_SPREAD = 0.15

# The mean of identical vectors can differ from them by rounding error, so treat distances this small as zero.
_FLOAT_TOLERANCE = 1e-12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``left`` and ``right`` with one matrix product."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    ).clip(min=0)


def with_moments(vectors: np.ndarray) -> np.ndarray:
    """Prepend 1 and the squared norm to each vector. Summed over a cluster, these give its size, variance and mean."""
    return np.column_stack(
        [np.ones(len(vectors)), np.square(vectors).sum(axis=1), vectors]
    )


@dataclass(frozen=True)
class Clustering:
    """A function that assigns cluster indices to a batch, and the per-cluster sums of ``with_moments``."""

    label: Callable[[Batch], np.ndarray]
    moments: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of vectors in each cluster."""
        return self.moments[:, 0]

    @property
    def means(self) -> np.ndarray:
        """The centroid of each cluster."""
        return self.moments[:, 2:] / self.sizes[:, None]

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance of each cluster's members from its centroid."""
        return (
            self.moments[:, 1] / self.sizes - np.square(self.means).sum(axis=1)
        ).clip(min=0)

    @property
    def inertia(self) -> float:
        """The within-cluster sum of squared distances to the centroid."""
        return float(self.sizes @ self.variances)

    def stand_in_silhouettes(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute proxy silhouettes using root mean square distances instead of mean distances."""
        rms_distances = np.sqrt(squared_distances(vectors, self.means) + self.variances)
        return compute_silhouettes(rms_distances * self.sizes, labels, self.sizes)


@dataclass(frozen=True)
class ClusterMetrics:
    """Quality metrics for one clustering. Undefined metrics are None."""

    inertia: float
    davies_bouldin: float | None
    calinski_harabasz: float | None
    silhouette: float | None = None
    silhouette_standard_error: float | None = None
    group_silhouettes: list[float] | None = None


def compute_silhouettes(
    distance_sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each vector's silhouette from its summed distances to the members of every cluster."""
    is_own_cluster = labels[:, None] == np.arange(len(sizes))
    within = distance_sums[is_own_cluster] / np.maximum(sizes[labels] - 1, 1)
    between = np.where(is_own_cluster, np.inf, distance_sums / sizes).min(axis=1)
    denom = np.maximum(within, between)
    return np.divide(
        between - within,
        denom,
        out=np.zeros(len(labels)),
        where=(sizes[labels] > 1) & (denom > 0),
    )


def _compute_exact_metrics(
    clustering: Clustering, distance_sums: np.ndarray, sum_squares: np.ndarray
) -> ClusterMetrics:
    """Compute the exact metrics from each cluster's sums of distances and squared distances to its centroid."""
    sizes, means = clustering.sizes, clustering.means
    n_samples = sizes.sum()
    n_clusters = len(sizes)
    inertia = float(sum_squares.sum())
    if n_clusters < 2:
        return ClusterMetrics(inertia, None, None)
    centroid_distances = np.linalg.norm(means[:, None] - means, axis=2) + np.diag(
        np.full(n_clusters, np.inf)
    )
    scatter = distance_sums / sizes
    davies_bouldin = calinski_harabasz = None
    if centroid_distances.min() > _FLOAT_TOLERANCE:
        davies_bouldin = float(
            ((scatter[:, None] + scatter) / centroid_distances).max(axis=1).mean()
        )
    if inertia > n_samples * _FLOAT_TOLERANCE**2:
        between_ss = sizes @ np.square(means - sizes @ means / n_samples).sum(axis=1)
        calinski_harabasz = float(
            between_ss * (n_samples - n_clusters) / (inertia * (n_clusters - 1))
        )
    return ClusterMetrics(inertia, davies_bouldin, calinski_harabasz)


def measure_groupings(
    groupings: Sequence[Clustering], probes: np.ndarray | None, batch: Batch
) -> Sums:
    """Compute one batch's partial sums for all metrics. Probe distances are held in memory one tile at a time."""
    vectors = batch["features"]
    sums = {}
    memberships = []
    for i, clustering in enumerate(groupings):
        labels = clustering.label(batch)
        memberships.append(one_hot := np.eye(len(clustering.sizes))[labels])
        sq_distances = np.square(vectors - clustering.means[labels]).sum(axis=1)
        sums[i, "distances"], sums[i, "squares"] = (
            np.sqrt(sq_distances) @ one_hot,
            sq_distances @ one_hot,
        )
        if probes is not None:
            sums[i, "stand_ins"] = (
                clustering.stand_in_silhouettes(vectors, labels) @ one_hot
            )
    if probes is not None:
        one_hot, tiles = np.hstack(memberships), np.array_split(
            probes, math.ceil(len(probes) / _PROBE_BATCH_SIZE)
        )
        sums["to_probes"] = np.vstack(
            [np.sqrt(squared_distances(tile, vectors)) @ one_hot for tile in tiles]
        )
    return sums


def _probe_sampling_keys(groupings: Sequence[Clustering], batch: Batch) -> Sums:
    assignments = enumerate(clustering.label(batch) for clustering in groupings)
    return {
        (i, int(k)): np.where(labels == k, batch["lot"], np.inf)
        for i, labels in assignments
        for k in np.unique(labels)
    }


def _estimate_silhouette_correction(
    clustering: Clustering, cluster: int, probes: np.ndarray, distance_sums: np.ndarray
) -> tuple[float, float]:
    """Return the mean residual (exact minus proxy silhouette) of a cluster's probes, and its standard error."""
    labels = np.full(len(probes), cluster)
    residuals = compute_silhouettes(
        distance_sums, labels, clustering.sizes
    ) - clustering.stand_in_silhouettes(probes, labels)
    unsampled_frac = 1 - len(probes) / clustering.sizes[cluster]
    return residuals.mean(), (
        math.sqrt(unsampled_frac * residuals.var(ddof=1) / len(probes))
        if unsampled_frac > 0
        else 0.0
    )


def _score_with_probes(
    aggregator: MultiPassAggregator, groupings: Sequence[Clustering], count: int
) -> tuple[list[ClusterMetrics], float]:
    """Return the metrics and the largest standard error of any cluster. Clusterings share most of their probes."""
    samples = aggregator.draw(partial(_probe_sampling_keys, groupings), count)
    probes, inverse = np.unique(
        np.vstack(list(samples.values())), axis=0, return_inverse=True
    )
    probe_indices = dict(
        zip(
            samples,
            np.split(inverse, np.cumsum([len(sample) for sample in samples.values()])),
            strict=False,
        )
    )
    sums = aggregator.total(partial(measure_groupings, groupings, probes))
    metrics = []
    max_std_error = 0.0
    distance_sums = np.hsplit(
        sums["to_probes"],
        np.cumsum([len(clustering.sizes) for clustering in groupings]),
    )
    for i, clustering in enumerate(groupings):
        sizes, indices = clustering.sizes, (
            probe_indices[i, k] for k in range(len(clustering.sizes))
        )
        corrections, std_errors = np.array(
            [
                _estimate_silhouette_correction(
                    clustering, k, probes[idx], distance_sums[i][idx]
                )
                for k, idx in enumerate(indices)
            ]
        ).T
        silhouettes = (sums[i, "stand_ins"] / sizes + corrections).clip(-1, 1)
        max_std_error = max(max_std_error, std_errors.max())
        metrics.append(
            replace(
                _compute_exact_metrics(
                    clustering, sums[i, "distances"], sums[i, "squares"]
                ),
                silhouette=float(np.average(silhouettes, weights=sizes)),
                silhouette_standard_error=float(
                    np.linalg.norm(std_errors * sizes) / sizes.sum()
                ),
                group_silhouettes=silhouettes.tolist(),
            )
        )
    return metrics, max_std_error


def score_clusterings(
    aggregator: MultiPassAggregator,
    groupings: Sequence[Clustering],
    error: float = SILHOUETTE_ERROR,
) -> list[ClusterMetrics]:
    """Score clusterings of the same data, each with two or more clusters. Requires ``features`` and ``lot`` columns."""
    sample_size = max(math.ceil((_STANDARD_ERRORS * _FIRST_SPREAD / error) ** 2), 2)
    while True:
        metrics, max_std_error = _score_with_probes(aggregator, groupings, sample_size)
        if _STANDARD_ERRORS * max_std_error <= error:
            return metrics
        sample_size *= 2


def _clustering_from_labels(
    aggregator: MultiPassAggregator,
) -> tuple[list[int], Clustering]:
    def sum_moments(batch: Batch) -> Sums:
        moments = with_moments(batch["features"])
        segments = batch["segment_id"]
        return {
            int(segment): moments[segments == segment].sum(axis=0)
            for segment in np.unique(segments)
        }

    sums = aggregator.total(sum_moments)
    if not sums:
        raise ModelError("no session is labelled")
    segments = sorted(sums)
    moments = np.array([sums[segment] for segment in segments])
    return segments, Clustering(
        lambda batch: np.searchsorted(segments, batch["segment_id"]), moments
    )


def segmentation_quality(labelled_sessions: DataFrame) -> DataFrame:
    """Return one row of exact metrics for a materialized table of ``features`` clustered by ``segment_id``."""
    aggregator = MultiPassAggregator(labelled_sessions.select("segment_id", "features"))
    segments, clustering = _clustering_from_labels(aggregator)
    sums = aggregator.total(partial(measure_groupings, [clustering], None))
    metrics = _compute_exact_metrics(
        clustering, sums[0, "distances"], sums[0, "squares"]
    )
    counts = int(clustering.sizes.sum()), len(segments)
    return create_local_dataframe(
        labelled_sessions.sparkSession,
        [(*counts, metrics.inertia, metrics.davies_bouldin, metrics.calinski_harabasz)],
        "session_count bigint, segment_count bigint, inertia double, davies_bouldin double, calinski_harabasz double",
    )


def segment_silhouettes(
    labelled_sessions: DataFrame, error: float = SILHOUETTE_ERROR, seed: int = 42
) -> DataFrame:
    """Return each segment's size and mean silhouette, estimated within ``error`` regardless of segment size."""
    aggregator = MultiPassAggregator(
        labelled_sessions.select(
            "segment_id", "features", lot(SESSION_KEY, seed).alias("lot")
        )
    )
    segments, clustering = _clustering_from_labels(aggregator)
    estimates = (
        score_clusterings(aggregator, [clustering], error)[0].group_silhouettes
        if len(segments) > 1
        else [None]
    )
    return create_local_dataframe(
        labelled_sessions.sparkSession,
        zip(segments, map(int, clustering.sizes), estimates, strict=True),
        "segment_id bigint, session_count bigint, approx_silhouette double",
    )
