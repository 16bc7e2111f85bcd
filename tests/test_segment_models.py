"""Test PCA, k-means, cluster quality metrics and anomaly scores against NumPy references on the same vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import array

from tabtrail.config import SegmentSettings
from tabtrail.errors import ModelError, SettingError
from tabtrail.models import cluster_quality, kmeans, passes
from tabtrail.models.cluster_quality import (
    Clustering,
    measure_groupings,
    segment_silhouettes,
    segmentation_quality,
)
from tabtrail.models.device_silhouette import device_silhouettes
from tabtrail.models.isolation import anomaly_scores
from tabtrail.models.passes import derive_uniforms
from tabtrail.models.pca import PrincipalComponents
from tabtrail.models.scaling import Scaler
from tabtrail.models.segments import SegmentModel
from tabtrail.operators.features import (
    MEMORY_FEATURES,
    NUMERIC_FEATURES,
    SEGMENT_FEATURES,
    select_segment_features,
)
from tabtrail.queries import segments
from tabtrail.queries.preparation import SESSION_FEATURES_SQL
from tabtrail.sources.scratch import materialize
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows, run_sql


@pytest.fixture(scope="module")
def labelled(fleet_dir) -> tuple[np.ndarray, np.ndarray]:
    """Return the fleet's standardised vectors and stored labels in key order, computed without Spark."""
    _, rows = run_sql(
        f"""SELECT features, segment_id FROM ({segments.STANDARDIZED_SQL}) JOIN ({segments.ASSIGNED_SEGMENTS_SQL})
        USING (device_id, session_id) ORDER BY device_id, session_id""",
        fleet_dir,
    )
    return tuple(map(np.array, zip(*rows, strict=True)))


def make_vector_table(spark, vectors, labels=None):
    labels = np.zeros(len(vectors), int) if labels is None else labels
    rows = [
        (n % 2, n, int(label), list(map(float, vector)))
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    schema = "device_id long, session_id long, segment_id long, features array<double>"
    return materialize(create_local_dataframe(spark, rows, schema))


def make_blobs(sizes, spread=1.0):
    rng = np.random.default_rng(3)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        rng.normal(0, 4, (len(sizes), 6))[labels]
        + rng.normal(0, spread, (len(labels), 6)),
        labels,
    )


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["device_id", "session_id"])


def reference_silhouettes(vectors, labels):
    scores = np.zeros(len(vectors))
    for index, (vector, label) in enumerate(zip(vectors, labels, strict=True)):
        distances, peer_count = (
            np.linalg.norm(vectors - vector, axis=1),
            np.sum(labels == label) - 1,
        )
        if peer_count:
            within = distances[labels == label].sum() / peer_count
            between = min(
                distances[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[index] = (between - within) / (max(within, between) or 1)
    return scores


def reference_cluster_metrics(vectors, labels):
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    centroids = [cluster.mean(axis=0) for cluster in clusters]
    dispersions = [
        np.linalg.norm(cluster - cluster.mean(axis=0), axis=1).mean()
        for cluster in clusters
    ]
    inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
    k = len(clusters)
    max_ratios = [
        max(
            (dispersions[i] + dispersions[j])
            / np.linalg.norm(centroids[i] - centroids[j])
            for j in range(k)
            if j != i
        )
        for i in range(k)
    ]
    between_ss = len(vectors) * vectors.var(axis=0).sum() - inertia
    return (
        float(inertia),
        float(np.mean(max_ratios)),
        float(between_ss * (len(vectors) - k) / (inertia * (k - 1))),
    )


def reference_kmeans(vectors, labels):
    while True:
        ids = np.unique(labels)
        distances = np.array(
            [
                np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
                for label in ids
            ]
        )
        previous_labels, labels = labels, ids[distances.argmin(axis=0)]
        if (previous_labels == labels).all():
            return labels, distances.min(axis=0)


def reference_pca(vectors):
    _, singular_values, axes = np.linalg.svd(vectors, full_matrices=False)
    signs = [
        np.sign(axis[np.flatnonzero(abs(axis) >= abs(axis).max() - 1e-9)[0]])
        for axis in axes
    ]
    return vectors @ axes.T * signs, singular_values**2 / np.sum(singular_values**2)


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    sums = passes.MultiPassAggregator(spark.range(0, 15, 1, 20)).total(
        lambda batch: {"sum": batch["id"].sum()}
    )
    assert sums == {"sum": 105}


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    def compute_sampling_keys(batch):
        return {draw: derive_uniforms(batch["lot"], draw) for draw in range(40)}

    def sample_ids(num_partitions):
        df = spark.range(0, 100_000, 1, num_partitions).select(
            array("id").alias("features"), passes.lot(["id"], 1)
        )
        return np.hstack(
            list(
                passes.MultiPassAggregator(df.toDF("features", "lot"))
                .draw(compute_sampling_keys, 100)
                .values()
            )
        )

    ids = sample_ids(1)
    assert np.array_equal(ids, sample_ids(7))
    assert len(np.unique(ids)) > 3_850
    assert np.histogram(ids, 4, (0, 100_000))[0] == pytest.approx(1_000, abs=120)


def test_scaler_gives_unit_variance_and_zeros_for_constants(spark, tmp_path):
    rows = [(1.0, 0.1, True), (2.0, 0.1, False), (6.0, 0.1, False)]
    df = create_local_dataframe(spark, rows, "x double, flat double, flag boolean")
    Scaler.fit(df, df.columns).save(spark, f"{tmp_path}/scaler.json")
    scaled = np.array(
        df.select(Scaler.load(spark, f"{tmp_path}/scaler.json").vector()).collect()
    )[:, 0]
    assert scaled.mean(axis=0) == pytest.approx(0) and scaled.var(
        axis=0
    ) == pytest.approx([1, 0, 1])
    assert not scaled[:, 1].any()


def test_pca_projection_matches_svd(spark, fleet_dir, labelled):
    coordinates, variance_ratios = reference_pca(labelled[0])
    num_components = np.flatnonzero(variance_ratios.cumsum() > 0.95)[0] + 1
    result = to_sorted_pandas(segments.pca_projection(spark, fleet_dir))
    assert np.stack(result.coordinates) == pytest.approx(
        coordinates[:, :num_components], abs=1e-8
    )
    assert set(result.component_count) == {num_components}
    assert result.variance_kept.to_numpy() == pytest.approx(
        variance_ratios[:num_components].sum()
    )
    explained_variance = segments.pca_explained_variance(spark, fleet_dir).toPandas()
    assert explained_variance.cumulative_share.to_numpy() == pytest.approx(
        variance_ratios.cumsum()
    )


def test_pca_centres_input_and_round_trips_through_save_and_load(spark, tmp_path):
    vectors = make_blobs([30, 30])[0] + 100
    df = make_vector_table(spark, vectors)
    PrincipalComponents.fit(df).first(2).save(spark, f"{tmp_path}/components.json")
    projected_df = df.orderBy("session_id").select(
        PrincipalComponents.load(spark, f"{tmp_path}/components.json").coordinates()
    )
    expected, _ = reference_pca(vectors - vectors.mean(axis=0))
    assert np.array(projected_df.collect())[:, 0] == pytest.approx(expected[:, :2])


def test_scatter_uses_first_two_principal_components(spark, fleet_dir, labelled):
    result = to_sorted_pandas(segments.segment_scatter(spark, fleet_dir))
    features = result[
        ["session_duration_seconds", "avg_usage_percent", "event_count"]
    ].to_numpy(float)
    expected, _ = reference_pca(
        (features - features.mean(axis=0)) / features.std(axis=0)
    )
    assert result[["pca1", "pca2"]].to_numpy() == pytest.approx(
        expected[:, :2], abs=1e-8
    )
    assert list(result.segment_id) == list(labelled[1])


def test_cluster_quality_metrics_match_reference(spark, fleet_dir, labelled):
    vectors, labels = labelled
    expected = (len(labels), len(set(labels)), *reference_cluster_metrics(*labelled))
    assert_rows(segments.cluster_quality(spark, fleet_dir), [expected])
    estimates = segments.approx_segment_silhouette(spark, fleet_dir).collect()
    scores = reference_silhouettes(vectors, labels)
    for segment, count, estimate in estimates:
        assert count == np.sum(labels == segment)
        assert estimate == pytest.approx(scores[labels == segment].mean(), abs=1e-6)


def test_undefined_metrics_are_null(spark):
    single_segment_df = make_vector_table(spark, [[0.0], [2.0]], [4, 4])
    assert_rows(segmentation_quality(single_segment_df), [(2, 1, 2.0, None, None)])
    assert_rows(segment_silhouettes(single_segment_df), [(4, 2, None)])
    same_centroid_df = make_vector_table(spark, [[-1.0], [1.0], [0.0]], [1, 1, 2])
    assert_rows(segmentation_quality(same_centroid_df), [(3, 2, 2.0, None, 0.0)])
    zero_inertia_df = make_vector_table(
        spark, [[0.1], [0.1], [0.1], [3.0]], [1, 1, 1, 2]
    )
    assert_rows(segmentation_quality(zero_inertia_df), [(4, 2, 0.0, 0.0, None)])


def test_silhouette_estimates_are_accurate_for_large_small_and_singleton_segments(
    spark,
):
    vectors, labels = make_blobs([4_000, 2_000, 12, 1], spread=3.0)
    scores = reference_silhouettes(vectors, labels)
    estimates = segment_silhouettes(
        make_vector_table(spark, vectors, labels), error=0.03
    ).toPandas()
    assert list(estimates.approx_silhouette) == pytest.approx(
        [scores[labels == n].mean() for n in range(4)], abs=0.005
    )


def test_silhouette_estimates_for_fifty_segments_meet_error_and_memory_bounds(spark):
    vectors, labels = make_blobs([900] * 5 + [60] * 45, spread=2.0)
    scores = reference_silhouettes(vectors, labels)
    estimates = segment_silhouettes(
        make_vector_table(spark, vectors, labels)
    ).toPandas()
    assert list(estimates.approx_silhouette) == pytest.approx(
        [scores[labels == n].mean() for n in range(50)], abs=0.02
    )

    sample_points = np.random.default_rng(0).normal(size=(50 * 507, 26))
    batch = {
        "features": sample_points[: passes.TILE_ROWS],
        "segment_id": np.arange(passes.TILE_ROWS) % 50,
    }
    moments = np.eye(50)[batch["segment_id"]].T @ cluster_quality.with_moments(
        batch["features"]
    )
    tracemalloc.start()
    measure_groupings(
        [Clustering(lambda rows: rows["segment_id"], moments)], sample_points, batch
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50e6


def test_silhouette_sample_grows_until_error_bound_is_met(spark, monkeypatch):
    monkeypatch.setattr(cluster_quality, "_FIRST_SPREAD", 0.002)
    vectors, labels = make_blobs([700, 700], spread=3.0)
    scores = reference_silhouettes(vectors, labels)
    estimates = segment_silhouettes(
        make_vector_table(spark, vectors, labels), error=0.001
    ).toPandas()
    assert list(estimates.approx_silhouette) == pytest.approx(
        [scores[labels == n].mean() for n in (0, 1)], abs=0.001
    )


def test_device_silhouettes_are_independent_of_block_size(spark):
    vectors, labels = make_blobs([40, 25, 1], spread=3.0)
    expected = [
        (
            device,
            33,
            len(set(labels[indices])),
            float(reference_silhouettes(vectors[indices], labels[indices]).mean()),
        )
        for device, indices in enumerate([np.s_[0::2], np.s_[1::2]])
    ]
    assert_rows(
        device_silhouettes(make_vector_table(spark, vectors, labels), block_sessions=7),
        expected,
    )


def test_refit_matches_reference_kmeans_initialised_from_stored_labels(
    spark, fleet_dir, labelled
):
    labels, distances = reference_kmeans(*labelled)
    result = to_sorted_pandas(segments.segment_model_refit(spark, fleet_dir))
    assert list(result.previous_segment_id) == list(labelled[1])
    assert list(result.segment_id) == list(labels)
    assert result.distance_to_centroid.to_numpy() == pytest.approx(distances, abs=1e-9)


def test_refit_drops_empty_segments(spark):
    centroids = kmeans.refit(
        make_vector_table(spark, [[0.0], [1.0], [10.0], [11.0]], [7, 8, 8, 9])
    )
    assert {segment: list(centroid) for segment, centroid in centroids.items()} == {
        7: [0.5],
        9: [10.5],
    }


def test_sweep_and_segmentation_agree_with_independent_fits(spark, fleet_dir, labelled):
    vectors = labelled[0]
    rng = np.random.default_rng(0)
    sweep = segments.kmeans_sweep(spark, fleet_dir).collect()
    assert [row.k for row in sweep] == list(range(2, 11))
    for row in sweep:
        inits = (
            vectors[rng.choice(len(vectors), row.k, replace=False)] for _ in range(10)
        )
        fits = (
            reference_kmeans(
                vectors, np.linalg.norm(vectors[:, None] - init, axis=2).argmin(axis=1)
            )
            for init in inits
        )
        assert row.inertia <= 1.05 * min(np.sum(distances**2) for _, distances in fits)
    (selected,) = [row for row in sweep if row.is_selected]
    assert selected.silhouette == max(row.silhouette for row in sweep)

    result = to_sorted_pandas(segments.segment_sessions(spark, fleet_dir))
    labels = result.segment_id.to_numpy()
    assert set(labels) == set(range(selected.k))
    metrics = selected.inertia, selected.davies_bouldin, selected.calinski_harabasz
    assert metrics == pytest.approx(reference_cluster_metrics(vectors, labels))
    assert selected.silhouette == pytest.approx(
        reference_silhouettes(vectors, labels).mean(), abs=1e-6
    )
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(selected.k)]
    )
    expected_distances = np.linalg.norm(vectors - centroids[labels], axis=1)
    assert result.distance_to_centroid.to_numpy() == pytest.approx(
        expected_distances, abs=0.05
    )


def test_sweep_recovers_imbalanced_synthetic_clusters(spark):
    vectors, labels = make_blobs([3_000, 1_500, 500])
    candidates = kmeans.sweep_k(
        make_vector_table(spark, vectors), 6, SegmentSettings(max_clusters=5, starts=3)
    )
    assert kmeans.select_best_k(candidates) == 3
    assert list(kmeans.nearest_centre(vectors, candidates[3].centres)) == list(labels)
    assert candidates[3].quality.silhouette == pytest.approx(
        reference_silhouettes(vectors, labels).mean(), abs=0.005
    )


def test_sweep_only_tries_k_below_distinct_vector_count(spark):
    mostly_duplicates = [[1.0]] * 20_000 + [[1.1], [0.9], [1.3]]
    assert list(
        kmeans.sweep_k(
            make_vector_table(spark, mostly_duplicates), 1, SegmentSettings(starts=2)
        )
    ) == [2, 3]
    with pytest.raises(ModelError, match="too few"):
        kmeans.sweep_k(
            make_vector_table(spark, [[0.0], [1.0], [1.0]]), 1, SegmentSettings()
        )


def test_feature_subset_model_includes_sessions_with_nulls_in_excluded_features(
    spark, fleet_dir
):
    assert select_segment_features(
        SegmentSettings().exclude
    ) == select_segment_features(["hour", "day_of_week_num", "Hour"])
    assert select_segment_features(SegmentSettings().exclude) == SEGMENT_FEATURES
    with pytest.raises(SettingError, match="no feature"):
        select_segment_features(NUMERIC_FEATURES)

    model = segments.segment_feature_choice(spark, fleet_dir).toPandas()
    feature_names = sorted(set(SEGMENT_FEATURES) - set(MEMORY_FEATURES))
    query = f"FROM (SELECT {', '.join(feature_names)} FROM ({SESSION_FEATURES_SQL})) WHERE COLUMNS(*) IS NOT NULL"
    values = np.array(run_sql(query, fleet_dir)[1], float)
    pivoted = model.pivot(index="segment_id", columns="feature")
    assert len(feature_names) == 20 and list(pivoted.centroid.columns) == feature_names
    assert pivoted.feature_mean.iloc[0].to_numpy() == pytest.approx(values.mean(axis=0))
    vectors = (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0), values.std(axis=0), 1
    )
    labels = kmeans.nearest_centre(vectors, pivoted.centroid.to_numpy())
    assert list(np.bincount(labels)) == list(pivoted.session_count[feature_names[0]])
    for segment, centroid in pivoted.centroid.iterrows():
        assert (
            np.linalg.norm(vectors[labels == segment].mean(axis=0) - centroid) <= 0.05
        )


@pytest.mark.parametrize("bounds", [(1, 5), (4, 3)])
def test_invalid_k_ranges_are_rejected(bounds):
    with pytest.raises(SettingError):
        SegmentSettings(*bounds)


def test_model_without_usable_rows_is_rejected(fleet):
    with pytest.raises(ModelError, match="no usable row"):
        SegmentModel.from_table(fleet.segment_model.where("segment_id = 77"))


def test_injected_outliers_get_highest_anomaly_scores(spark):
    vectors = make_blobs([3_000])[0]
    vectors[:5] += np.random.default_rng(1).choice([-9, 9], (5, 6))
    df = make_vector_table(spark, vectors)
    scored_df = anomaly_scores(df, list("abcdef"))
    ranked = scored_df.toPandas().sort_values("anomaly_score", ascending=False)
    assert set(ranked.session_id[:5]) == set(range(5)) and ranked.is_anomaly[:5].all()
    assert ranked.is_anomaly.mean() < 0.15
    assert_rows(anomaly_scores(df.repartition(5), list("abcdef")), scored_df)


def test_long_session_of_hot_device_has_highest_anomaly_score(
    spark, fleet_dir, labelled
):
    result = to_sorted_pandas(segments.session_anomaly_scores(spark, fleet_dir))
    assert result.anomaly_score.between(0, 1).all()
    feature_indices = [
        SEGMENT_FEATURES.index(name) for name in result.most_unusual_feature
    ]
    assert abs(labelled[0])[
        range(len(feature_indices)), feature_indices
    ] == pytest.approx(abs(labelled[0]).max(axis=1))
    assert (
        result.anomaly_score.to_numpy().argmax()
        == np.linalg.norm(labelled[0], axis=1).argmax()
    )
