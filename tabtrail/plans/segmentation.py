"""Jobs that fit, apply and refit the behavior segment model. They expect complete sessions from a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabtrail.config import SegmentSettings
from tabtrail.models import kmeans
from tabtrail.models.pca import PrincipalComponents
from tabtrail.models.scaling import Scaler
from tabtrail.models.segments import SegmentModel
from tabtrail.operators.features import SEGMENT_FEATURES, select_segment_features
from tabtrail.operators.validation import require_non_empty
from tabtrail.plans.lake import (
    COMPONENTS,
    SCALER,
    SEGMENT_MODEL,
    SEGMENT_PROFILE,
    SEGMENTS,
    Lake,
)
from tabtrail.reports.segments import format_profile, segment_profile
from tabtrail.sources.scratch import materialize
from tabtrail.sources.tables import create_local_dataframe, write_csv

_CLUSTER_METRICS = ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz")


def scaling_stage(
    lake: Lake, sessions: DataFrame, feature_cols: Sequence[str] = SEGMENT_FEATURES
) -> Scaler:
    """Fit and save the segment feature scaler, then reload and return it."""
    Scaler.fit(sessions, feature_cols).save(lake.spark, lake.path(SCALER))
    return Scaler.load(lake.spark, lake.path(SCALER))


def component_stage(
    lake: Lake, vectors: DataFrame, variance_threshold: float = 0.95
) -> PrincipalComponents:
    """Fit PCA and save the components needed to reach the given explained variance ratio."""
    components = PrincipalComponents.fit(vectors).keeping(variance_threshold)
    components.save(lake.spark, lake.path(COMPONENTS))
    return components


def build_sweep_table(
    spark: SparkSession, candidates: dict[int, kmeans.CandidateFit]
) -> DataFrame:
    """Return the clustering metrics for each candidate k, flagging the selected one."""
    best_k = kmeans.select_best_k(candidates)
    rows = [
        (k, *(getattr(fit.quality, name) for name in _CLUSTER_METRICS), k == best_k)
        for k, fit in candidates.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"k int, {', '.join(f'{name} double' for name in _CLUSTER_METRICS)}, is_selected boolean",
    )


def _save_and_reload(lake: Lake, model: SegmentModel) -> SegmentModel:
    return SegmentModel.from_table(
        lake.write(SEGMENT_MODEL, model.to_table(lake.spark))
    )


def segment_stage(
    lake: Lake, sessions: DataFrame, settings: SegmentSettings
) -> DataFrame:
    """Select the number of segments by silhouette score, and write the model, labeled sessions and profile."""
    scaler = scaling_stage(lake, sessions, select_segment_features(settings.exclude))
    vectors = sessions.withColumn("features", scaler.vector())
    component_stage(lake, vectors, settings.variance_kept)
    candidates = kmeans.sweep_k(vectors, len(scaler.names), settings)
    best_k = kmeans.select_best_k(candidates)
    model = SegmentModel.from_centres(
        scaler, dict(enumerate(candidates[best_k].centres))
    )
    segments = assign_stage(lake, sessions, _save_and_reload(lake, model))
    profile_stage(lake, segments)
    metrics_by_k = {k: asdict(fit.quality) for k, fit in candidates.items()}
    lake.record(
        "segments", asdict(settings), chosen_k=best_k, quality_by_k=metrics_by_k
    )
    return segments


def assign_stage(lake: Lake, sessions: DataFrame, model: SegmentModel) -> DataFrame:
    """Write each session with its features, assigned segment and distance to the centroid."""
    return lake.write(SEGMENTS, model.assign(sessions))


def refit_stage(lake: Lake, sessions: DataFrame, model: SegmentModel) -> DataFrame:
    """Refit a saved model's centroids on the current sessions, preserving segment IDs, and save the result.

    Returns the sessions with ``previous_segment_id``, the new segment and the distance to its centroid.
    """
    scaler = scaling_stage(lake, sessions)
    labeled_sessions = model.assign(sessions).drop("distance_to_centroid")
    centroids = kmeans.refit(labeled_sessions.withColumn("features", scaler.vector()))
    refitted_model = _save_and_reload(
        lake, SegmentModel.from_centres(scaler, centroids)
    )
    return refitted_model.assign(
        labeled_sessions.withColumnRenamed("segment_id", "previous_segment_id")
    )


def profile_stage(lake: Lake, segments: DataFrame) -> DataFrame:
    """Write the segment profile as a human-readable CSV and return it at full precision."""
    profile = materialize(segment_profile(segments))
    require_non_empty(profile, "the table of labelled sessions")
    write_csv(format_profile(profile), lake.path(SEGMENT_PROFILE))
    return profile
