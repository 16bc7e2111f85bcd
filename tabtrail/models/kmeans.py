"""K-means over all sessions, with all initialisations of every k sharing the same passes over the data.

A sweep over nine values of k with ten initialisations each is ninety fits. Run sequentially they would scan
the data a few thousand times; here one pass updates all the fits that have not converged yet. Centres are
initialised from the whole table by k-means|| (Bahmani et al., 2012), also in shared passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabtrail.config import SegmentSettings
from tabtrail.errors import ModelError
from tabtrail.models.cluster_quality import (
    Clustering,
    ClusterMetrics,
    score_clusterings,
    squared_distances,
    with_moments,
)
from tabtrail.models.passes import (
    Batch,
    MultiPassAggregator,
    Sums,
    lot,
    derive_uniforms,
)
from tabtrail.operators.sessions import SESSION_KEY

MAX_PASSES = 300

# Each k-means|| round samples this many candidates per initialisation for every centre of the largest k.
_OVERSAMPLING = 10
_SEEDING_STEPS = 25

# Squared distances use a matrix product, so rounding error can put identical vectors up to this far apart.
_SAME_VECTOR_TOLERANCE = 1e-9

# A fit is identified by (k, initialisation index).
_FitId = tuple[int, int]
_Fits = dict[_FitId, np.ndarray]


class _ConvergedFit(NamedTuple):
    centres: np.ndarray
    grouping: Clustering


@dataclass(frozen=True)
class CandidateFit:
    """The best fit for one value of k."""

    centres: np.ndarray
    quality: ClusterMetrics


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""
    return (np.square(centres).sum(axis=1) / 2 - vectors @ centres.T).argmin(axis=1)


def _sum_by_cluster(
    labels: np.ndarray, num_clusters: int, values: np.ndarray
) -> np.ndarray:
    return (labels == np.arange(num_clusters)[:, None]) @ values


def _assign_clusters(centres: np.ndarray, batch: Batch) -> np.ndarray:
    return nearest_centre(batch["features"], centres)


def _init_sampling_keys(pools: Sums, first_draw: int, batch: Batch) -> Sums:
    """Return exponential sampling keys; the smallest give a sample weighted by squared distance from the pool."""
    sampling_keys = {}
    for init_id, pool in pools.items():
        exponentials = -np.log(derive_uniforms(batch["lot"], first_draw + init_id))
        weights = (
            squared_distances(batch["features"], pool).min(axis=1)
            if len(pool)
            else np.ones(len(exponentials))
        )
        sampling_keys[init_id] = np.divide(
            exponentials,
            weights,
            out=np.full(len(exponentials), np.inf),
            where=weights > _SAME_VECTOR_TOLERANCE,
        )
    return sampling_keys


def _count_pool_assignments(pools: Sums, batch: Batch) -> Sums:
    return {
        init_id: np.bincount(_assign_clusters(pool, batch), minlength=len(pool))
        for init_id, pool in pools.items()
    }


def _sample_candidate_pools(
    aggregator: MultiPassAggregator, num_features: int, settings: SegmentSettings
) -> Sums:
    """Sample distinct candidate centres per initialisation, adding rounds while there are too few and more exist."""
    pools = {init_id: np.empty((0, num_features)) for init_id in range(settings.starts)}
    for round_index in count():
        sample_size = _OVERSAMPLING * settings.max_clusters if round_index else 1
        samples = aggregator.draw(
            partial(_init_sampling_keys, pools, round_index * settings.starts),
            sample_size,
        )
        if not any(map(len, samples.values())):
            break
        pools = {
            init_id: np.unique(np.vstack([pool, samples[init_id]]), axis=0)
            for init_id, pool in pools.items()
        }
        if (
            round_index >= settings.seeding_rounds
            and min(map(len, pools.values())) > settings.max_clusters
        ):
            break
    return pools


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce weighted candidates to k centres using greedy k-means++ followed by local Lloyd iterations."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    min_sq_distances = squared_distances(points, centres)[:, 0]
    while len(centres) < k:
        costs = weights * min_sq_distances
        trial_centres = points[
            rng.choice(
                len(points),
                2 + int(math.log(k)),
                p=costs / costs.sum() if costs.any() else None,
            )
        ]
        trial_sq_distances = np.minimum(
            min_sq_distances[:, None], squared_distances(points, trial_centres)
        )
        best_trial = (weights @ trial_sq_distances).argmin()
        centres = np.vstack([centres, trial_centres[best_trial]])
        min_sq_distances = trial_sq_distances[:, best_trial]
    weighted_moments = with_moments(points) * weights[:, None]
    for _ in range(_SEEDING_STEPS):
        previous_centres = centres
        centres = _update_centres(
            _sum_by_cluster(nearest_centre(points, centres), k, weighted_moments),
            points,
        )
        if np.array_equal(previous_centres, centres):
            break
    return centres


def _update_centres(moments: np.ndarray, fallback_points: np.ndarray) -> np.ndarray:
    """Recompute centres as cluster means, reinitialising each empty cluster at the farthest fallback point."""
    centres = moments[:, 2:] / np.where(moments[:, :1] > 0, moments[:, :1], 1)
    has_centre = moments[:, 0] > 0
    for empty_cluster in np.flatnonzero(~has_centre):
        centres[empty_cluster] = fallback_points[
            squared_distances(fallback_points, centres[has_centre]).min(axis=1).argmax()
        ]
        has_centre[empty_cluster] = True
    return centres


def _compute_fit_moments(fits: _Fits, batch: Batch) -> Sums:
    """Compute the per-cluster moments of a batch for every fit.

    All centres are stacked, so a batch takes two matrix products regardless of the number of fits.
    Each centre has a contiguous row of scores, which is overwritten in place with its membership mask.
    """
    vectors = batch["features"]
    centres = np.vstack(list(fits.values()))
    membership = centres @ vectors.T
    half_sq_norms = np.square(centres).sum(axis=1, keepdims=True) / 2
    offsets = np.cumsum([0, *map(len, fits.values())])
    for start, end in pairwise(offsets):
        scores = np.subtract(
            half_sq_norms[start:end], membership[start:end], out=membership[start:end]
        )
        is_nearest = scores == scores.min(axis=0)
        if np.count_nonzero(is_nearest) != len(vectors):
            is_nearest = scores.argmin(axis=0) == np.arange(end - start)[:, None]
        scores[:] = is_nearest
    return dict(
        zip(
            fits,
            np.split(membership @ with_moments(vectors), offsets[1:-1]),
            strict=True,
        )
    )


def _fit_until_converged(
    aggregator: MultiPassAggregator,
    fits: _Fits,
    tolerance: float,
    fallback_points: np.ndarray,
) -> dict[_FitId, _ConvergedFit]:
    """Iterate each fit until every centre is within ``tolerance`` of its cluster mean, up to ``MAX_PASSES``."""
    active_fits, converged_fits = dict(fits), {}
    for passes_left in reversed(range(MAX_PASSES)):
        for fit_id, moments in aggregator.total(
            partial(_compute_fit_moments, active_fits)
        ).items():
            centres, active_fits[fit_id] = active_fits[fit_id], _update_centres(
                moments, fallback_points
            )
            has_converged = (
                np.linalg.norm(active_fits[fit_id] - centres, axis=1).max() <= tolerance
            )
            if moments[:, 0].all() and (has_converged or not passes_left):
                del active_fits[fit_id]
                size_order = np.argsort(-moments[:, 0], kind="stable")
                converged_fits[fit_id] = _ConvergedFit(
                    centres[size_order],
                    Clustering(
                        partial(_assign_clusters, centres[size_order]),
                        moments[size_order],
                    ),
                )
        if not active_fits:
            break
    return converged_fits


def sweep_k(
    vectors: DataFrame, num_features: int, settings: SegmentSettings
) -> dict[int, CandidateFit]:
    """Return the lowest-inertia fit and its metrics for each configured k below the number of distinct vectors.

    ``vectors`` is a materialised table of session keys and standardised ``features`` of length ``num_features``.
    Centres are ordered by descending segment size.
    """
    with MultiPassAggregator(
        vectors.select("features", lot(SESSION_KEY, settings.seed).alias("lot"))
    ) as aggregator:
        pools = _sample_candidate_pools(aggregator, num_features, settings)
        num_distinct = min(map(len, pools.values()))
        k_values = range(
            settings.min_clusters, min(settings.max_clusters, num_distinct - 1) + 1
        )
        if not k_values:
            raise ModelError(
                f"{num_distinct} distinct sessions are too few for {settings.min_clusters} segments"
            )
        weights = aggregator.total(partial(_count_pool_assignments, pools))
        initial_centres = {
            (k, init_id): _init_centres(
                pool,
                weights[init_id],
                k,
                np.random.default_rng([settings.seed, k, init_id]),
            )
            for k in k_values
            for init_id, pool in pools.items()
        }
        fits = _fit_until_converged(
            aggregator, initial_centres, settings.tolerance, pools[0]
        )
        fit_ids_by_k = groupby(sorted(fits), key=lambda fit_id: fit_id[0])
        best_fits = {
            k: min(map(fits.get, fit_ids), key=lambda fit: fit.grouping.inertia)
            for k, fit_ids in fit_ids_by_k
        }
        cluster_metrics = score_clusterings(
            aggregator,
            [fit.grouping for fit in best_fits.values()],
            settings.silhouette_error,
        )
    return {
        k: CandidateFit(fit.centres, metrics)
        for (k, fit), metrics in zip(best_fits.items(), cluster_metrics, strict=True)
    }


def select_best_k(candidates: dict[int, CandidateFit]) -> int:
    """Return the k with the highest silhouette score, breaking ties by smallest k."""
    return min(candidates, key=lambda k: (-candidates[k].quality.silhouette, k))


def _assign_segments(centres: dict[int, np.ndarray] | None, batch: Batch) -> np.ndarray:
    if centres is None:
        return batch["segment_id"]
    sq_distances = [
        np.square(batch["features"] - centre).sum(axis=1) for centre in centres.values()
    ]
    return np.array(list(centres))[np.argmin(sq_distances, axis=0)]


def _relabel(
    earlier: dict[int, np.ndarray] | None,
    current: dict[int, np.ndarray] | None,
    batch: Batch,
) -> Sums:
    labels = _assign_segments(current, batch)
    moments = with_moments(batch["features"])
    sums: Sums = {
        int(segment_id): moments[labels == segment_id].sum(axis=0)
        for segment_id in np.unique(labels)
    }
    return sums | {"changed": np.sum(labels != _assign_segments(earlier, batch))}


def refit(
    labelled_df: DataFrame, max_iterations: int = MAX_PASSES
) -> dict[int, np.ndarray]:
    """Warm-start k-means from the stored ``segment_id`` labels, run until none changes, and return centres by id.

    Segments that become empty are dropped. Intermediate labels are never written: each pass recomputes
    the previous labels from the previous centres.
    """
    previous_centres = centres = None
    with MultiPassAggregator(
        labelled_df.select("segment_id", "features")
    ) as aggregator:
        for _ in range(max_iterations):
            sums = aggregator.total(partial(_relabel, previous_centres, centres))
            if not sums:
                raise ModelError("no session is labelled")
            if not sums.pop("changed") and centres is not None:
                break
            previous_centres, centres = centres, {
                segment_id: sums[segment_id][2:] / sums[segment_id][0]
                for segment_id in sorted(sums)
            }
    return centres
