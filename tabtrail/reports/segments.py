"""Reports that compare segments. Tables derived from the profile have only a few rows per segment."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, row_number, stddev_samp

from tabtrail.models.pca import PrincipalComponents
from tabtrail.models.scaling import Scaler
from tabtrail.operators.features import NUMERIC_FEATURES
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.operators.validation import require_columns
from tabtrail.sources.tables import create_local_dataframe

PROFILE_COLUMNS = (
    *(
        name
        for name in NUMERIC_FEATURES
        if name not in ("is_weekend", "crosses_midnight")
    ),
    "distance_to_centroid",
)
HEATMAP_COLUMNS = tuple(
    name for name in PROFILE_COLUMNS[:-1] if name not in ("hour", "day_of_week_num")
)
SCATTER_COLUMNS = ("session_duration_seconds", "avg_usage_percent", "event_count")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compute each segment's size, share, most frequent dominant category and feature means (ignoring nulls)."""
    require_columns(
        segments,
        ["segment_id", "dominant_category", *PROFILE_COLUMNS],
        "the segmented sessions",
    )
    profile = (
        segments.groupBy("segment_id", "dominant_category")
        .agg(
            count("*").alias("sessions"),
            *(
                expr(f"(sum(double({name})) AS total, count({name}) AS n) AS {name}")
                for name in PROFILE_COLUMNS
            ),
        )
        .groupBy("segment_id")
        .agg(
            F.sum("sessions").alias("session_count"),
            expr(
                "min_by(dominant_category, (-sessions, dominant_category)) AS dominant_category"
            ),
            *(
                expr(f"try_divide(sum({name}.total), sum({name}.n)) AS {name}")
                for name in PROFILE_COLUMNS
            ),
        )
    )
    share = (
        100 * col("session_count") / F.sum("session_count").over(Window.partitionBy())
    ).alias("share_pct")
    return profile.select(
        "segment_id", "session_count", share, "dominant_category", *PROFILE_COLUMNS
    )


def format_profile(profile: DataFrame) -> DataFrame:
    """Format the profile for display: sort by segment, round shares to two decimals and means to four."""
    decimals = {"share_pct": 2} | dict.fromkeys(PROFILE_COLUMNS, 4)
    rounded = profile.withColumns(
        {name: bround(name, scale) for name, scale in decimals.items()}
    )
    return rounded.coalesce(1).sortWithinPartitions("segment_id")


def distinguishing_features(profile: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each segment's top features by absolute deviation from the unweighted mean across segments."""
    mean_structs = ", ".join(
        f"('{name}' AS feature, {name} AS mean)" for name in PROFILE_COLUMNS
    )
    rank_window = Window.partitionBy("segment_id").orderBy(
        F.abs("deviation").desc(), "position"
    )
    return (
        profile.selectExpr(
            "segment_id", f"posexplode(array({mean_structs})) AS (position, entry)"
        )
        .withColumn(
            "deviation",
            col("entry.mean") - avg("entry.mean").over(Window.partitionBy("position")),
        )
        .select(
            "segment_id",
            row_number().over(rank_window).alias("feature_rank"),
            "entry.feature",
            "deviation",
        )
        .filter(f"feature_rank <= {top_n}")
    )


def profile_zscores(profile: DataFrame) -> DataFrame:
    """Convert each segment's feature means to z-scores across that segment's own features, for the heatmap."""
    w = Window.partitionBy("segment_id")
    z_score = (col("mean_value") - avg("mean_value").over(w)) / (
        stddev_samp("mean_value").over(w) + 1e-12
    )
    return profile.unpivot(
        "segment_id", list(HEATMAP_COLUMNS), "feature", "mean_value"
    ).withColumn("z_score", z_score)


def explained_variance(
    spark: SparkSession, components: PrincipalComponents, feature_names: Sequence[str]
) -> DataFrame:
    """Return each principal component's explained variance ratio, cumulative ratio and highest-loading feature."""
    shares = components.variance_shares
    leading_features = [
        feature_names[loadings.index(max(loadings))] for loadings in components.loadings
    ]
    rows = zip(
        range(1, len(shares) + 1),
        shares,
        accumulate(shares),
        leading_features,
        strict=True,
    )
    schema = "component int, variance_share double, cumulative_share double, leading_feature string"
    return create_local_dataframe(spark, rows, schema)


def segment_scatter(segments: DataFrame) -> DataFrame:
    """Return each session's duration, memory usage and event count, with their first two PCA coordinates.

    The input is scanned three times, so pass a materialized table.
    """
    scaled = segments.withColumn(
        "features", Scaler.fit(segments, SCATTER_COLUMNS).vector()
    )
    projected = scaled.withColumn(
        "place", PrincipalComponents.fit(scaled).first(2).coordinates()
    )
    return projected.selectExpr(
        *SESSION_KEY,
        "segment_id",
        "dominant_category",
        *SCATTER_COLUMNS,
        "place[0] AS pca1",
        "place[1] AS pca2",
    )
