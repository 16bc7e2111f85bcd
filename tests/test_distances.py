"""Tests for the distance computation that k-means runs on each batch of every iteration."""

from __future__ import annotations

import numpy as np
import pytest

from tabtrail.models.cluster_quality import with_moments
from tabtrail.models.kmeans import _compute_fit_moments
from tests.measuring import measure_peak_memory

# Use small integers so that many distances tie exactly.
VECTORS = np.random.default_rng(0).integers(4, size=(2_000, 3)).astype(float)


def reference_squared_distances(centroids: np.ndarray) -> np.ndarray:
    return np.square(VECTORS[:, None] - centroids).sum(axis=2)


def test_stacked_fits_share_distance_matrix_and_assign_ties_to_first_centroid():
    fits = {
        (5, start): centroids
        for start, centroids in enumerate(np.split(VECTORS[:200], 40))
    }
    fits[2, 0] = np.array([[0.0, 0, 0], [3, 0, 0]])
    moments, peak_bytes = measure_peak_memory(
        lambda: _compute_fit_moments(fits, {"features": VECTORS})
    )
    for fit_key, centroids in fits.items():
        membership = np.eye(len(centroids))[
            reference_squared_distances(centroids).argmin(axis=1)
        ]
        assert moments[fit_key] == pytest.approx(membership.T @ with_moments(VECTORS))
    assert peak_bytes < 1.5 * reference_squared_distances(VECTORS[:200]).nbytes
