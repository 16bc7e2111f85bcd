"""Queries that standardise, project, segment and profile sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabtrail.config import SegmentSettings
from tabtrail.models import kmeans
from tabtrail.models.cluster_quality import segment_silhouettes, segmentation_quality
from tabtrail.models.device_silhouette import device_silhouettes
from tabtrail.models.isolation import anomaly_scores
from tabtrail.models.pca import PrincipalComponents
from tabtrail.operators.features import (
    MEMORY_FEATURES,
    SEGMENT_FEATURES,
    select_segment_features,
)
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.plans import segmentation
from tabtrail.plans.lake import SEGMENT_MODEL, Lake
from tabtrail.plans.screening import quarantine_incomplete_sessions
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import COMPLETE_SESSIONS_SQL
from tabtrail.reports import segments
from tabtrail.sources.scratch import materialize

_ASSIGNMENT_COLUMNS = ("segment_id", "distance_to_centroid")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised 26-feature vectors for complete sessions and save the scaling parameters."""
    lake = Lake.scratch(spark)
    sessions = quarantine_incomplete_sessions(
        lake, QueryContext(spark, data_dir).stored_features
    )
    return sessions.select(
        *SESSION_KEY,
        segmentation.scaling_stage(lake, sessions).vector().alias("features"),
    )


UNPIVOTED_FEATURES_SQL = f"""
SELECT device_id, session_id,
    unnest(range({len(SEGMENT_FEATURES)})) AS place, unnest({list(SEGMENT_FEATURES)}) AS feature,
    unnest([{", ".join(f"{name}::DOUBLE" for name in SEGMENT_FEATURES)}]) AS x
FROM ({COMPLETE_SESSIONS_SQL})
"""

STANDARDIZED_SQL = f"""
SELECT device_id, session_id, list(z ORDER BY place) AS features
FROM (
    SELECT *, if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
    FROM ({UNPIVOTED_FEATURES_SQL}) WINDOW w AS (PARTITION BY place)
) GROUP BY device_id, session_id
"""


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project standardised sessions onto the principal components that explain 95% of the variance."""
    vectors = QueryContext(spark, data_dir).vectors
    components = segmentation.component_stage(Lake.scratch(spark), vectors)
    return vectors.select(
        *SESSION_KEY,
        components.coordinates().alias("coordinates"),
        lit(len(components.loadings)).alias("component_count"),
        lit(sum(components.variance_shares)).alias("variance_kept"),
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance ratio and top feature, to guide component selection."""
    return segments.explained_variance(
        spark,
        PrincipalComponents.fit(QueryContext(spark, data_dir).vectors),
        SEGMENT_FEATURES,
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means for k from 2 to 10 on four cluster quality metrics and flag the best k."""
    candidates = kmeans.sweep_k(
        QueryContext(spark, data_dir).vectors, len(SEGMENT_FEATURES), SegmentSettings()
    )
    return segmentation.build_sweep_table(spark, candidates)


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions with k selected by silhouette score, and save the labels, profile and model."""
    lake = Lake.scratch(spark)
    sessions = quarantine_incomplete_sessions(
        lake, QueryContext(spark, data_dir).stored_features
    )
    return segmentation.segment_stage(lake, sessions, SegmentSettings()).select(
        *SESSION_KEY, *_ASSIGNMENT_COLUMNS
    )


def segment_feature_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a segmentation model without time and memory features, and return it with segment sizes."""
    lake = Lake.scratch(spark)
    settings = SegmentSettings(exclude=(*SegmentSettings.exclude, *MEMORY_FEATURES))
    required_features = select_segment_features(settings.exclude)
    sessions = quarantine_incomplete_sessions(
        lake, QueryContext(spark, data_dir).stored_features, needed=required_features
    )
    segment_sizes = (
        segmentation.segment_stage(lake, sessions, settings)
        .groupBy("segment_id")
        .count()
    )
    return lake.read(SEGMENT_MODEL).join(
        segment_sizes.withColumnRenamed("count", "session_count"), "segment_id"
    )


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sessions to segments using the stored model, without refitting, and save the assignments."""
    context = QueryContext(spark, data_dir)
    lake = Lake.scratch(spark)
    model = context.segmentation
    assignments = segmentation.assign_stage(
        lake, quarantine_incomplete_sessions(lake, context.stored_features), model
    )
    return assignments.select(*SESSION_KEY, *_ASSIGNMENT_COLUMNS)


ASSIGNED_SEGMENTS_SQL = f"""
SELECT device_id, session_id, segment_id,
    sqrt(sum(pow((x - feature_mean) / if(feature_scale = 0, 1, feature_scale) - centroid, 2) ORDER BY feature))
        AS distance_to_centroid
FROM ({UNPIVOTED_FEATURES_SQL}) JOIN segment_model USING (feature) GROUP BY device_id, session_id, segment_id
QUALIFY row_number() OVER (PARTITION BY device_id, session_id ORDER BY distance_to_centroid, segment_id) = 1
"""


def segment_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored centroids on current sessions until convergence, preserving segment IDs."""
    context = QueryContext(spark, data_dir)
    lake = Lake.scratch(spark)
    model = context.segmentation
    assignments = segmentation.refit_stage(
        lake, quarantine_incomplete_sessions(lake, context.stored_features), model
    )
    return assignments.select(*SESSION_KEY, "previous_segment_id", *_ASSIGNMENT_COLUMNS)


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, memory usage, segment and 2D coordinates for the dashboard scatter plot."""
    return segments.segment_scatter(materialize(QueryContext(spark, data_dir).segments))


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored segmentation by inertia and by the Davies-Bouldin and Calinski-Harabasz indices."""
    return segmentation_quality(QueryContext(spark, data_dir).labelled_vectors)


def device_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of the stored segmentation within each device's sessions."""
    return device_silhouettes(QueryContext(spark, data_dir).labelled_vectors)


DEVICE_SILHOUETTES_SQL = f"""
WITH labelled AS (SELECT * FROM ({STANDARDIZED_SQL}) JOIN ({ASSIGNED_SEGMENTS_SQL}) USING (device_id, session_id)),
reaches AS (
    SELECT device_id, one.session_id, one.segment_id AS own, other.segment_id AS seen,
        avg(list_distance(one.features, other.features)) FILTER (one.session_id <> other.session_id) AS reach
    FROM labelled one JOIN labelled other USING (device_id) GROUP BY ALL
), sessions AS (
    SELECT device_id, own, min(reach) FILTER (own = seen) AS a, min(reach) FILTER (own <> seen) AS b
    FROM reaches GROUP BY device_id, session_id, own
)
SELECT device_id, count(*) AS session_count, count(DISTINCT own) AS segment_count,
    if(segment_count > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette
FROM sessions GROUP BY device_id
"""


def approx_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each stored segment across all devices."""
    return segment_silhouettes(QueryContext(spark, data_dir).labelled_vectors)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored segment by size, share, most frequent category and feature means, and write the report."""
    return segmentation.profile_stage(
        Lake.scratch(spark), QueryContext(spark, data_dir).segments
    )


SEGMENT_PROFILE_SQL = f"""
SELECT segment_id, count(*) AS session_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    first(dominant_category ORDER BY alike DESC, dominant_category) AS dominant_category,
    {", ".join(f"avg({name}) AS {name}" for name in segments.PROFILE_COLUMNS)}
FROM (
    SELECT *, count(*) OVER (PARTITION BY segment_id, dominant_category) AS alike
    FROM ({COMPLETE_SESSIONS_SQL}) JOIN ({ASSIGNED_SEGMENTS_SQL}) USING (device_id, session_id)
) GROUP BY segment_id
"""

SEGMENT_MEANS_SQL = f"""
SELECT segment_id, unnest(range({len(segments.PROFILE_COLUMNS)})) AS place,
    unnest({list(segments.PROFILE_COLUMNS)}) AS feature, unnest([{", ".join(segments.PROFILE_COLUMNS)}]) AS mean_value
FROM ({SEGMENT_PROFILE_SQL})
"""


def segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features of each stored segment that deviate most from the mean across segments."""
    return segments.distinguishing_features(
        segments.segment_profile(QueryContext(spark, data_dir).segments)
    )


DISTINGUISHING_FEATURES_SQL = f"""
SELECT segment_id, row_number() OVER (PARTITION BY segment_id ORDER BY abs(deviation) DESC, place)::INT AS feature_rank,
    feature, deviation
FROM (SELECT *, mean_value - avg(mean_value) OVER (PARTITION BY feature) AS deviation FROM ({SEGMENT_MEANS_SQL}))
QUALIFY feature_rank <= 5
"""


def segment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature means as z-scores computed within each segment, for the segment heatmap."""
    return segments.profile_zscores(
        segments.segment_profile(QueryContext(spark, data_dir).segments)
    )


PROFILE_ZSCORES_SQL = f"""
SELECT segment_id, feature, mean_value,
    (mean_value - avg(mean_value) OVER w) / (stddev_samp(mean_value) OVER w + 1e-12) AS z_score
FROM ({SEGMENT_MEANS_SQL}) WHERE feature NOT IN ('hour', 'day_of_week_num', 'distance_to_centroid')
WINDOW w AS (PARTITION BY segment_id)
"""


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag anomalous sessions with an isolation forest over the standardised features."""
    return anomaly_scores(QueryContext(spark, data_dir).vectors, SEGMENT_FEATURES)
