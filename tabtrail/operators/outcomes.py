"""Match served forecasts to their actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    bool_or,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from tabtrail.operators.skew import join_lookup
from tabtrail.operators.timeline import (
    TIME_BUCKET_WIDTH,
    time_bucket_column,
    with_time_bucket,
)
from tabtrail.operators.validation import require_columns


def get_served_forecasts(
    forecast_log: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated ID, device, category and extra ``columns`` of forecasts with a non-null category."""
    required_columns = ["forecast_id", "device_id", "predicted_category", *columns]
    require_columns(forecast_log, required_columns, "the forecast log")
    return (
        forecast_log.filter("predicted_category IS NOT NULL")
        .select(*required_columns)
        .distinct()
    )


def with_next_session(forecasts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a ``target`` struct with the device's first session that starts strictly after ``issued_at``.

    Forecasts with no later session are dropped. Candidates are computed once per time bucket that contains
    forecasts: the sessions starting in that bucket, plus the first one after it. A device's window partition
    therefore has at most one row per bucket, regardless of the number of forecasts.
    """
    bucket_column = time_bucket_column(TIME_BUCKET_WIDTH)
    forecasts = with_time_bucket(forecasts, "issued_at", TIME_BUCKET_WIDTH)
    attribute_columns = [
        name for name in sessions.columns if name not in ("device_id", "session_start")
    ]
    session_starts = with_time_bucket(
        sessions, "session_start", TIME_BUCKET_WIDTH
    ).select(
        "device_id",
        bucket_column,
        struct("session_start", *attribute_columns).alias("session"),
        lit(False).alias("is_asked"),
    )
    forecast_buckets = forecasts.select(
        "device_id", bucket_column, lit(True).alias("is_asked")
    )
    first_session_after_bucket = expr("lead(get(starting, 0)) IGNORE NULLS").over(
        Window.partitionBy("device_id").orderBy(bucket_column)
    )
    candidates = (
        session_starts.unionByName(forecast_buckets, allowMissingColumns=True)
        .groupBy("device_id", bucket_column)
        .agg(
            sort_array(collect_list("session")).alias("starting"),
            bool_or("is_asked").alias("is_asked"),
        )
        .withColumn("_candidates", array_append("starting", first_session_after_bucket))
        .filter("is_asked")
        .select("device_id", bucket_column, "_candidates")
    )
    target = expr(
        "get(filter(_candidates, session -> session.session_start > issued_at), 0)"
    )
    matched_forecasts = join_lookup(
        forecasts, candidates, ["device_id", bucket_column]
    ).withColumn("target", target)
    return matched_forecasts.filter("target IS NOT NULL").drop(
        bucket_column, "_candidates"
    )


def join_forecast_outcomes(forecast_log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each served forecast to the next session and compare the predicted and actual dominant categories."""
    forecasts = get_served_forecasts(
        forecast_log, ["issued_at", "model_version", "category_confidence"]
    )
    targets = sessions.select(
        "device_id", "session_start", "session_id", "dominant_category"
    )
    return with_next_session(forecasts, targets).selectExpr(
        "forecast_id",
        "device_id",
        "model_version",
        "target.session_id AS target_session_id",
        "target.dominant_category AS actual_category",
        "predicted_category",
        "predicted_category = target.dominant_category AS category_correct",
        "category_confidence",
    )
