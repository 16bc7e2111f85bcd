"""The 32 time, volume, memory and behaviour features of a session."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tabtrail.errors import require_setting
from tabtrail.functions.times import (
    TIMES_OF_DAY,
    epoch_day,
    seconds_between,
    time_of_day,
    utc_hour,
    utc_weekday,
)
from tabtrail.functions.vectors import as_vector, is_finite
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.nearest import (
    align_nearest,
    to_event_skew_splits,
    compute_alignment_skew_splits,
)
from tabtrail.operators.session_summary import summarize_sessions
from tabtrail.operators.sessions import SESSION_KEY, session_bucket_width, sessionize
from tabtrail.operators.skew import is_sampled
from tabtrail.operators.timeline import time_bucket_column, with_time_bucket
from tabtrail.operators.validation import require_columns


@dataclass(frozen=True)
class _FeatureGroup:
    """A feature group's required event columns, their aggregations, and the derived feature expressions."""

    needs: tuple[str, ...]
    measures: dict[str, tuple[str, str]]
    features: dict[str, str]


def _entropy_sql(column: str) -> str:
    return f"if({column}_values < 2, 0D, log2({column}_events) - {column}_bits / {column}_events)"


_MEMORY_INPUTS = ("used_mb", "available_mb", "usage_percent")
_DURATION_MICROS_SQL = "(unix_micros(session_end) - unix_micros(session_start))"

_CORE_GROUP = _FeatureGroup(
    needs=("visit_count", *_MEMORY_INPUTS),
    measures={
        "visits": ("sum", "visit_count"),
        "min_used_mb": ("min", "used_mb"),
        "max_used_mb": ("max", "used_mb"),
        "max_usage_percent": ("max", "usage_percent"),
        **{f"{column}_sum": ("sum", column) for column in _MEMORY_INPUTS},
        **{
            f"{column}_events": ("sum", f"int({column} IS NOT NULL)")
            for column in _MEMORY_INPUTS
        },
    },
    features={
        "session_duration_seconds": f"{_DURATION_MICROS_SQL} div 1000000",
        "event_count": "event_count",
        "unique_domains": "domain_values",
        "unique_categories": "category_values",
        "dominant_category": "category_mode",
        "total_visit_count": "coalesce(visits, 0)",
        "min_used_mb": "min_used_mb",
        "avg_used_mb": "try_divide(used_mb_sum, used_mb_events)",
        "max_used_mb": "max_used_mb",
        "avg_available_mb": "try_divide(available_mb_sum, available_mb_events)",
        "avg_usage_percent": "try_divide(usage_percent_sum, usage_percent_events)",
        "max_usage_percent": "max_usage_percent",
    },
)

_BEHAVIOR_GROUP = _FeatureGroup(
    needs=(),
    measures={
        "max_gap": ("max", "if(session_event_index > 0, gap_seconds, 0D)"),
        **{
            f"{column}_events": ("sum", f"int({column} IS NOT NULL)")
            for column in ("domain", "category")
        },
    },
    features={
        # This is the only feature that counts null as an additional distinct domain.
        "repeat_visit_ratio": "(event_count - domain_values - int(domain_events < event_count)) / event_count",
        "max_domain_repeats": "domain_top",
        "top_domain_share": "domain_top / event_count",
        "top_category_share": "category_top / event_count",
        "events_per_minute": f"coalesce(try_divide(event_count, {_DURATION_MICROS_SQL} / 6e7), 0D)",
        "avg_gap_seconds": f"coalesce(try_divide({_DURATION_MICROS_SQL} / 1e6, event_count - 1), 0D)",
        "median_gap_seconds": "coalesce(median_gap, 0D)",
        "max_gap_seconds": "max_gap",
        "category_entropy": _entropy_sql("category"),
        "domain_entropy": _entropy_sql("domain"),
        "domain_diversity_index": "domain_values / event_count",
        "category_switch_count": "category_switches",
    },
)

TEMPORAL_FEATURES = (
    "session_start",
    "session_end",
    "hour",
    "day_of_week_num",
    "is_weekend",
    "time_of_day",
    "session_hour_span",
    "crosses_midnight",
)
ALL_FEATURES = (*TEMPORAL_FEATURES, *_CORE_GROUP.features, *_BEHAVIOR_GROUP.features)
MEMORY_FEATURES = tuple(
    name for name in _CORE_GROUP.features if name.endswith(_MEMORY_INPUTS)
)

# The 28 numeric or boolean features; the 26 used for segmentation by default, which omit hour and weekday
# to focus on behaviour; and the 32 values that represent a session in forecasting.
NUMERIC_FEATURES = tuple(
    name
    for name in ALL_FEATURES
    if name not in ("session_start", "session_end", "time_of_day", "dominant_category")
)
SEGMENT_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in ("hour", "day_of_week_num")
)
SEQUENCE_FEATURES = (
    *NUMERIC_FEATURES,
    *(f"time_of_day_{name}" for name in TIMES_OF_DAY),
)


def _aggregate_features(
    events: DataFrame, groups: Sequence[_FeatureGroup]
) -> DataFrame:
    required_cols = [
        *SESSION_KEY,
        "session_event_index",
        "event_time",
        "gap_seconds",
        "domain",
        "category",
    ]
    session_bounds = {
        "session_start": ("min", "event_time"),
        "session_end": ("max", "event_time"),
    }
    aggregations = dict(session_bounds)
    feature_exprs = []
    for group in groups:
        required_cols += group.needs
        aggregations |= group.measures
        feature_exprs += [f"{expr} AS {name}" for name, expr in group.features.items()]
    require_columns(events, required_cols, "the sessionised events")
    return summarize_sessions(events, aggregations).selectExpr(
        *SESSION_KEY, *session_bounds, *feature_exprs
    )


def _with_calendar_features(sessions: DataFrame) -> DataFrame:
    hour = utc_hour("session_start")
    weekday = utc_weekday("session_start")
    return sessions.withColumns(
        {
            "hour": hour,
            "day_of_week_num": weekday,
            "is_weekend": weekday >= 5,
            "time_of_day": time_of_day(hour),
            "session_hour_span": seconds_between("session_start", "session_end") / 3600,
            "crosses_midnight": epoch_day("session_start") != epoch_day("session_end"),
        }
    )


def temporal_features(sessions: DataFrame) -> DataFrame:
    """Compute temporal features in UTC from one row per session with its start and end times."""
    require_columns(
        sessions, [*SESSION_KEY, "session_start", "session_end"], "the sessions"
    )
    return _with_calendar_features(sessions).select(*SESSION_KEY, *TEMPORAL_FEATURES)


def core_features(events: DataFrame) -> DataFrame:
    """Compute duration, volume, dominant category and memory usage from aligned, categorised, sessionised events."""
    return _aggregate_features(events, [_CORE_GROUP]).select(
        *SESSION_KEY, *_CORE_GROUP.features
    )


def behavior_features(events: DataFrame) -> DataFrame:
    """Compute repeat-visit, event-rate, diversity and switching features from categorised, sessionised events."""
    return _aggregate_features(events, [_BEHAVIOR_GROUP]).select(
        *SESSION_KEY, *_BEHAVIOR_GROUP.features
    )


def session_features(events: DataFrame) -> DataFrame:
    """Compute all three feature groups in one aggregation, avoiding a join that could drop sessions."""
    return _with_calendar_features(
        _aggregate_features(events, [_CORE_GROUP, _BEHAVIOR_GROUP])
    ).select(*SESSION_KEY, *ALL_FEATURES)


def events_from_feeds(
    history: DataFrame,
    samples: DataFrame,
    categorizer: Categorizer,
    tolerance_seconds: float = 5,
    inactivity_minutes: float = 15,
) -> DataFrame:
    """Align, sessionise and categorise the feeds to produce the input for the feature functions.

    Alignment and sessionisation share one skew detection pass and one shuffle.
    """
    spark = history.sparkSession
    bucket_width = session_bucket_width(inactivity_minutes)
    events = with_time_bucket(history, "event_time", bucket_width)
    sampled_feeds = events.filter(is_sampled(spark, ["event_id"])), samples.filter(
        is_sampled(spark, ["sample_id"])
    )
    skew_splits = compute_alignment_skew_splits(
        *sampled_feeds, tolerance_seconds, bucket_width
    )
    aligned_df = align_nearest(
        events,
        samples,
        tolerance_seconds,
        _MEMORY_INPUTS,
        cell_width=bucket_width,
        lanes=skew_splits,
    )
    sessionized_df = sessionize(
        aligned_df, inactivity_minutes, lanes=to_event_skew_splits(skew_splits)
    )
    return categorizer.categorize(sessionized_df.drop(time_bucket_column(bucket_width)))


def select_segment_features(exclude: Collection[str]) -> tuple[str, ...]:
    """Return the numeric and boolean features not in ``exclude``. Unknown names are ignored."""
    selected_features = tuple(name for name in NUMERIC_FEATURES if name not in exclude)
    require_setting(
        bool(selected_features), "the exclusion list leaves no feature to segment by"
    )
    return selected_features


def filter_complete_sessions(
    features: DataFrame, feature_names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Keep sessions with finite values for all ``feature_names``. Dropped sessions had no memory sample or no domain."""
    require_columns(features, [*SESSION_KEY, *ALL_FEATURES], "the session features")
    return features.filter(" AND ".join(map(is_finite, feature_names)))


def sequence_vector() -> Column:
    """Assemble the unscaled feature vector in ``SEQUENCE_FEATURES`` order."""
    return as_vector(
        [*NUMERIC_FEATURES, *(f"time_of_day <=> '{name}'" for name in TIMES_OF_DAY)]
    )
