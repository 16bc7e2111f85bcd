"""Sessionization: group consecutive events with no gap longer than the inactivity threshold.

A time bucket no wider than the threshold cannot contain a session boundary, so boundaries are detected using
one row per bucket. For the same reason, a device has at most one session per threshold interval (96 a day by
default), regardless of event volume. This bound makes window functions over a device's *sessions* safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    max_by,
    row_number,
    struct,
)

from tabtrail.errors import require_setting
from tabtrail.functions.times import MINUTE, seconds_between
from tabtrail.operators.skew import SkewSplits
from tabtrail.operators.timeline import (
    TIME_BUCKET_WIDTH,
    DEVICE_KEY,
    Timeline,
    time_bucket_column,
    with_time_bucket,
)
from tabtrail.operators.validation import require_columns

SESSION_KEY = ("device_id", "session_id")


def threshold_micros(inactivity_minutes: float) -> int:
    """Validate that the inactivity threshold is positive and convert it to microseconds."""
    require_setting(inactivity_minutes > 0, "inactivity_minutes must be positive")
    return max(1, round(inactivity_minutes * MINUTE))


def session_bucket_width(inactivity_minutes: float) -> int:
    """Return the time bucket width used for sessionization, in microseconds."""
    return min(TIME_BUCKET_WIDTH, threshold_micros(inactivity_minutes))


def sessionize(
    events: DataFrame,
    inactivity_minutes: float = 15,
    keys: Sequence[str] = DEVICE_KEY,
    carry: Sequence[str] = (),
    lanes: SkewSplits | None = None,
) -> DataFrame:
    """Assign each event a session and an index within it. A gap equal to the threshold does not start a new session.

    Adds ``session_id`` (1-based per timeline), ``session_event_index`` (0-based), ``session_start``,
    ``session_end`` and ``gap_seconds`` (time since the previous event, even across sessions). For each column
    in ``carry``, adds ``previous_NAME`` with that event's value. Events are ordered by ``event_time``, then
    ``event_id``. If ``keys`` is empty, all events form a single timeline.
    """
    threshold = threshold_micros(inactivity_minutes)
    require_columns(events, [*keys, "event_id", "event_time", *carry], "the events")
    timeline = Timeline(
        events,
        keys,
        "event_time",
        "event_id",
        session_bucket_width(inactivity_minutes),
        lanes,
    )
    lag_columns = ["event_time", *carry]

    last_values = {
        f"_last_{name}": max_by(name, struct("event_time", "event_id"))
        for name in carry
    }
    session_window = timeline.across_slices.partitionBy(*keys, "session_id")
    full_session_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_session = f"coalesce(unix_micros(_first_time) - unix_micros(_entering_event_time) > {threshold}, true)"
    slices = (
        timeline.summarize(
            _size=count("*"),
            _first_time=F.min("event_time"),
            _last_event_time=F.max("event_time"),
            **last_values,
        )
        .withColumns(
            {
                f"_entering_{name}": lag(f"_last_{name}").over(timeline.across_slices)
                for name in lag_columns
            }
        )
        .withColumn(
            "session_id", count_if(expr(is_new_session)).over(timeline.across_slices)
        )
        .withColumns(
            {
                "_offset": F.sum("_size").over(session_window) - col("_size"),
                "session_start": F.min("_first_time").over(full_session_window),
                "session_end": F.max("_last_event_time").over(full_session_window),
            }
        )
    )

    annotated_events = timeline.annotate(
        slices,
        _rank=row_number().over(timeline.within_slice),
        **{
            f"_lagged_{name}": lag(name).over(timeline.within_slice)
            for name in lag_columns
        },
    )
    previous_values = {
        name: expr(f"if(_rank = 1, _entering_{name}, _lagged_{name})")
        for name in lag_columns
    }
    return annotated_events.select(
        *events.columns,
        "session_id",
        expr("_offset + _rank - 1 AS session_event_index"),
        "session_start",
        "session_end",
        seconds_between(previous_values["event_time"], "event_time").alias(
            "gap_seconds"
        ),
        *(previous_values[name].alias(f"previous_{name}") for name in carry),
    )


def aggregate_activity_spans(
    events: DataFrame, inactivity_minutes: float, group_keys: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Aggregate events into one span per group and time bucket, with its start, end and event count.

    Map-side partial aggregation means only spans are shuffled.
    """
    bucket_width = threshold_micros(inactivity_minutes)
    require_columns(events, [*group_keys, "event_time"], "the events")
    spans = (
        with_time_bucket(events, "event_time", bucket_width)
        .groupBy(*group_keys, time_bucket_column(bucket_width))
        .agg(
            F.min("event_time").alias("span_start"),
            F.max("event_time").alias("span_end"),
            count("*").alias("event_count"),
        )
    )
    return spans.drop(time_bucket_column(bucket_width))


def assign_session_ids(
    spans: DataFrame, threshold: int | str, keys: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Add ``session_id`` to spans, which may overlap. ``threshold`` is an integer or SQL expression in microseconds."""
    span_window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"coalesce(unix_micros(span_start) - unix_micros(_reached) > {threshold}, true)"
    )
    sessionized_spans = spans.withColumn("_reached", max_previous_end).withColumn(
        "session_id", count_if(is_new_session).over(span_window)
    )
    return sessionized_spans.drop("_reached")


def merge_spans(
    spans: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge spans by ``group_keys`` into ``session_start``, ``session_end``, ``event_count`` and ``extra_aggs``."""
    return spans.groupBy(*group_keys).agg(
        F.min("span_start").alias("session_start"),
        F.max("span_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        *extra_aggs,
    )


def compute_session_bounds(
    events: DataFrame, inactivity_minutes: float = 15, keys: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Return one row per session with its start, end and event count, without sorting or shuffling the events."""
    spans = aggregate_activity_spans(events, inactivity_minutes, keys)
    return merge_spans(
        assign_session_ids(spans, threshold_micros(inactivity_minutes), keys),
        [*keys, "session_id"],
    )


def count_session_categories(
    events: DataFrame, inactivity_minutes: float = 15
) -> DataFrame:
    """Return one row per session and category, with its ``event_count`` and an ``is_dominant`` flag.

    The most frequent category is dominant, with ties broken by name ascending. ``session_start`` and
    ``session_end`` cover the whole session.
    """
    spans = aggregate_activity_spans(
        events, inactivity_minutes, [*DEVICE_KEY, "category"]
    )
    category_counts = merge_spans(
        assign_session_ids(spans, threshold_micros(inactivity_minutes)),
        [*SESSION_KEY, "category"],
    )
    frequency_window = Window.partitionBy(*SESSION_KEY).orderBy(
        desc("event_count"), "category"
    )
    full_session_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_counts.select(
        *SESSION_KEY,
        F.min("session_start").over(full_session_window).alias("session_start"),
        F.max("session_end").over(full_session_window).alias("session_end"),
        "category",
        "event_count",
        (row_number().over(frequency_window) == 1).alias("is_dominant"),
    )


def get_dominant_categories(
    events: DataFrame, inactivity_minutes: float = 15
) -> DataFrame:
    """Return one row per session with its start, end and ``dominant_category``."""
    dominant_categories = count_session_categories(events, inactivity_minutes).filter(
        "is_dominant"
    )
    return dominant_categories.selectExpr(
        *SESSION_KEY, "session_start", "session_end", "category AS dominant_category"
    )
