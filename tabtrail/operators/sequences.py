"""Sliding windows of consecutive sessions for forecast model training and inference.

The window functions here run over a device's sessions, whose count is bounded by elapsed time (see ``sessions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    row_number,
    sort_array,
    struct,
    when,
)

from tabtrail.errors import require_setting
from tabtrail.functions.vectors import mean_vector
from tabtrail.operators.features import (
    SEQUENCE_FEATURES,
    filter_complete_sessions,
    sequence_vector,
)
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.operators.timeline import with_row_index

SPLITS = ("train", "validation", "test")


def _build_session_vectors(features: DataFrame) -> DataFrame:
    attribute_columns = ("session_start", "session_end", "dominant_category")
    return filter_complete_sessions(features).select(
        *SESSION_KEY, *attribute_columns, sequence_vector().alias("vector")
    )


def behavior_sequences(features: DataFrame, length: int = 5) -> DataFrame:
    """Build one example per complete session preceded by ``length`` complete sessions on the same device.

    The preceding sessions, oldest first, form the input window and the session itself is the target.
    ``start_time`` is the start of the window and ``end_time`` is the start of the target session.
    """
    require_setting(length >= 1, "the window length must be at least 1")
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_id"
    )
    lookback_window = device_window.rowsBetween(-length, -1)
    examples = _build_session_vectors(features).select(
        "device_id",
        (row_number().over(device_window) - (length + 1))
        .cast("bigint")
        .alias("sequence_id"),
        collect_list("session_id").over(lookback_window).alias("session_ids"),
        lag("session_start", length).over(device_window).alias("start_time"),
        col("session_start").alias("end_time"),
        collect_list("vector").over(lookback_window).alias("feature_vectors"),
        col("session_id").alias("target_session_id"),
        col("dominant_category").alias("target_category"),
        col("vector").alias("target_features"),
    )
    return examples.filter("sequence_id >= 0")


def get_latest_windows(features: DataFrame, length: int = 5) -> DataFrame:
    """Return each device's latest ``length`` complete sessions, oldest first, excluding devices with fewer."""
    require_setting(length >= 1, "the window length must be at least 1")
    recency_rank = row_number().over(
        Window.partitionBy("device_id").orderBy(
            desc("session_start"), desc("session_id")
        )
    )
    session_struct = struct("session_start", "session_id", "session_end", "vector")
    return (
        _build_session_vectors(features)
        .withColumn("age", recency_rank)
        .filter(f"age <= {length}")
        .groupBy("device_id")
        .agg(sort_array(collect_list(session_struct)).alias("sessions"))
        .filter(f"size(sessions) = {length}")
        .selectExpr(
            "device_id",
            "sessions.session_id AS session_ids",
            "sessions.vector AS feature_vectors",
            "element_at(sessions, -1).session_end AS last_session_end",
        )
    )


def build_category_profiles(features: DataFrame) -> DataFrame:
    """Compute the count and mean feature vector of complete sessions for each dominant category."""
    return (
        _build_session_vectors(features)
        .groupBy(col("dominant_category").alias("category"))
        .agg(
            count("*").alias("session_count"),
            mean_vector("vector", len(SEQUENCE_FEATURES)).alias("mean_features"),
        )
    )


def _compute_split_boundaries(
    row_count: int, train_percent: int, validation_percent: int
) -> tuple[int, int]:
    """Return the validation and test start indices. The validation split may be empty with five rows or fewer."""
    require_setting(
        train_percent > 0
        and validation_percent > 0
        and train_percent + validation_percent < 100,
        "the train and validation shares must be positive and leave room for a test share",
    )
    return max(1, row_count * train_percent // 100), max(
        2, row_count * (train_percent + validation_percent) // 100
    )


def _split_name(is_validation_or_later: Column, is_test: Column) -> Column:
    return (
        when(is_test, "test")
        .when(is_validation_or_later, "validation")
        .otherwise("train")
    )


def chronological_index(
    sequences: DataFrame, train_percent: int = 80, validation_percent: int = 10
) -> DataFrame:
    """Add a global ``time_index``, ordered by ``end_time`` then device, and the corresponding ``split_name``.

    The input is read more than once, so pass a materialized table.
    """
    validation_start, test_start = _compute_split_boundaries(
        sequences.count(), train_percent, validation_percent
    )
    time_index = col("time_index")
    indexed = with_row_index(sequences, [], "end_time", "device_id", "time_index")
    return indexed.withColumn(
        "split_name",
        _split_name(time_index >= validation_start, time_index >= test_start),
    )


def with_split(
    sequences: DataFrame, train_percent: int = 80, validation_percent: int = 10
) -> DataFrame:
    """Add the same ``split_name`` as ``chronological_index``, without the index column.

    Splitting chronologically prevents future data from leaking into training. Only the two sort columns are
    ranked. The wide rows are then compared with the two split boundary rows and are never shuffled.
    """
    split_starts = _compute_split_boundaries(
        sequences.count(), train_percent, validation_percent
    )
    indexed = with_row_index(
        sequences.select("end_time", "device_id"),
        [],
        "end_time",
        "device_id",
        "time_index",
    )
    boundary_rows = indexed.filter(col("time_index").isin(*split_starts)).selectExpr(
        "*", "unix_micros(end_time) AS micros"
    )
    boundary_predicates = {
        row.time_index: f"array(unix_micros(end_time), device_id) >= array({row.micros}L, {row.device_id}L)"
        for row in boundary_rows.collect()
    }
    return sequences.withColumn(
        "split_name",
        _split_name(
            *(expr(boundary_predicates.get(start, "false")) for start in split_starts)
        ),
    )
