"""Build gold session features from the raw feeds: align, categorize, sessionize, compute features and publish.

Each stage validates its input before overwriting its output table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from tabtrail.errors import DataValidationError
from tabtrail.operators.categories import Categorizer, coverage_metrics
from tabtrail.operators.features import session_features
from tabtrail.operators.nearest import (
    align_nearest,
    compute_alignment_skew_splits,
    has_any_match,
    tolerance_micros,
)
from tabtrail.operators.sessions import (
    SESSION_KEY,
    session_bucket_width,
    sessionize,
    threshold_micros,
)
from tabtrail.operators.skew import SkewSplits, is_sampled
from tabtrail.operators.timeline import time_bucket_column
from tabtrail.operators.validation import (
    require_columns,
    require_non_null,
    require_non_empty,
    require_unique_key,
)
from tabtrail.plans.lake import (
    ALIGNED,
    CATEGORIZED,
    FEATURES,
    SESSIONS,
    SILVER_FEATURES,
    Lake,
)
from tabtrail.reports.pacing import session_statistics
from tabtrail.sources.scratch import materialize


class FeedValidationResult(NamedTuple):
    """Result of validating both feeds: the page view count and the split points for skewed time buckets."""

    events: int
    lanes: SkewSplits


def _validate_and_profile_feed(
    feed: DataFrame, id_col: str, time_col: str, feed_name: str
) -> tuple[Row, DataFrame]:
    """Validate a feed and return its row count, time range and a sample for skew detection, using a single scan.

    Unsampled rows are aggregated into one row per null pattern.
    """
    columns = [id_col, "device_id", time_col]
    micros = unix_micros(time_col)
    require_columns(feed, columns, feed_name)
    sampled = when(is_sampled(feed.sparkSession, [id_col]), struct(*columns)).alias(
        "sampled"
    )
    grouped = feed.groupBy(
        sampled,
        *(when(col(column).isNotNull(), True).alias(column) for column in columns),
    )
    profile = materialize(
        grouped.agg(
            count("*").alias("n"),
            F.min(micros).alias("start"),
            F.max(micros).alias("end"),
        )
    )
    stats = require_non_null(
        profile, columns, feed_name, "n", start=F.min("start"), end=F.max("end")
    )
    return stats, profile.dropna(subset="sampled").select("sampled.*")


def validate_feeds(
    history: DataFrame, samples: DataFrame, tolerance_seconds: float = 5
) -> FeedValidationResult:
    """Raise if either feed is empty or lacks IDs, devices or timestamps, or if no rows match within the tolerance."""
    tolerance_micros(tolerance_seconds)
    history_stats, sampled_history = _validate_and_profile_feed(
        history, "event_id", "event_time", "the browser history"
    )
    memory_stats, sampled_memory = _validate_and_profile_feed(
        samples, "sample_id", "sample_time", "the memory feed"
    )
    if max(history_stats.start, memory_stats.start) > min(
        history_stats.end, memory_stats.end
    ):
        raise DataValidationError(
            "the browser history and the memory feed do not overlap in time"
        )
    if not has_any_match(history, samples, tolerance_seconds):
        raise DataValidationError(
            f"no page view has a memory sample within {tolerance_seconds} seconds"
        )
    return FeedValidationResult(
        history_stats.row_count,
        compute_alignment_skew_splits(
            sampled_history, sampled_memory, tolerance_seconds
        ),
    )


def align_stage(
    lake: Lake,
    history: DataFrame,
    samples: DataFrame,
    tolerance_seconds: float = 5,
    validation_result: FeedValidationResult | None = None,
) -> DataFrame:
    """Write each page view with its nearest memory sample. Runs ``validate_feeds`` unless its result is passed in."""
    event_count, skew_splits = validation_result or validate_feeds(
        history, samples, tolerance_seconds
    )
    observation = Observation()
    aligned = align_nearest(history, samples, tolerance_seconds, lanes=skew_splits)
    stored = lake.write(
        ALIGNED, aligned.observe(observation, count("usage_percent").alias("matched"))
    )
    matched_count = observation.get["matched"]
    parameters = {"tolerance_seconds": tolerance_seconds}
    lake.record(
        "align",
        parameters,
        events=event_count,
        matched=matched_count,
        match_rate=matched_count / event_count,
    )
    return stored


def categorize_stage(lake: Lake, events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Write categorized events and record lookup coverage metrics."""
    observation = Observation()
    matched = (
        Categorizer(lookup).match(events).observe(observation, *coverage_metrics())
    )
    stored = lake.write(CATEGORIZED, matched.select(*events.columns, "category"))
    lake.record("categorize", {}, **observation.get)
    return stored


def session_stage(
    lake: Lake,
    events: DataFrame,
    inactivity_minutes: float = 15,
    skew_splits: SkewSplits | None = None,
) -> DataFrame:
    """Write sessionized events and record the session count, sizes and median duration.

    Reuses an earlier stage's ``skew_splits`` to skip skew detection if they use this threshold's time bucket width.
    """
    threshold_micros(inactivity_minutes)
    require_non_null(events, ["event_id", "device_id", "event_time"], "the event table")
    if (
        skew_splits
        and time_bucket_column(session_bucket_width(inactivity_minutes))
        not in skew_splits.keys
    ):
        skew_splits = None
    stored = lake.write(
        SESSIONS, sessionize(events, inactivity_minutes, lanes=skew_splits)
    )
    sessions = stored.groupBy(*SESSION_KEY, "session_start", "session_end").agg(
        count("*").alias("event_count")
    )
    lake.record(
        "sessions",
        {"inactivity_minutes": inactivity_minutes},
        **session_statistics(sessions).first().asDict(),
    )
    return stored


def feature_stage(lake: Lake, sessionized: DataFrame) -> DataFrame:
    """Build and write the silver feature table from the stored sessionized events."""
    require_non_empty(sessionized, "the table of sessionised events")
    return store_features(lake, session_features(sessionized))


def store_features(lake: Lake, features: DataFrame) -> DataFrame:
    """Overwrite the silver feature table after validating that the input is non-empty and has unique session keys."""
    staged = materialize(features)
    session_count = require_unique_key(staged, SESSION_KEY, "the feature table")
    if not session_count:
        raise DataValidationError("the table of sessionised events is empty")
    stored = lake.write(SILVER_FEATURES, staged)
    lake.record("features", {}, sessions=session_count)
    return stored


def publish_stage(lake: Lake, features: DataFrame) -> DataFrame:
    """Publish the features to the gold layer, sorted by session start time."""
    return lake.write(FEATURES, features.orderBy("session_start", *SESSION_KEY))
