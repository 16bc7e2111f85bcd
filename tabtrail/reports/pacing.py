"""Reports on session size, session duration and time gaps between page views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, least, lit, row_number

from tabtrail.errors import require_setting
from tabtrail.functions.times import MINUTE, seconds_between
from tabtrail.operators import quantiles
from tabtrail.operators.session_summary import summarize_sessions
from tabtrail.operators.sessions import (
    aggregate_activity_spans,
    merge_spans,
    assign_session_ids,
    sessionize,
)
from tabtrail.operators.tallies import histogram


def session_statistics(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the session count, mean and maximum events per session, and exact median duration."""
    with_duration = sessions.withColumn(
        "seconds", seconds_between("session_start", "session_end")
    )
    return (
        quantiles.rank_distinct_values(
            with_duration,
            keys,
            "seconds",
            events=F.sum("event_count"),
            largest=F.max("event_count"),
        )
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(copies), 0) AS session_count"),
            expr("sum(events) / sum(copies) AS avg_events"),
            F.max("largest").alias("max_events"),
            quantiles.quantile(0.5).alias("median_duration_seconds"),
        )
    )


def threshold_sweep(
    history: DataFrame, thresholds_minutes: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Compute ``session_statistics`` for each inactivity threshold in a single pass over the events."""
    require_setting(len(thresholds_minutes) > 0, "give at least one threshold")
    spans = aggregate_activity_spans(history, min(thresholds_minutes)).withColumn(
        "threshold_minutes", explode(lit(sorted(set(thresholds_minutes))))
    )
    partition_keys = ["device_id", "threshold_minutes"]
    sessionized_spans = assign_session_ids(
        spans, f"threshold_minutes * {MINUTE}L", partition_keys
    )
    return session_statistics(
        merge_spans(sessionized_spans, [*partition_keys, "session_id"]),
        ["threshold_minutes"],
    )


def describe_sessions(events: DataFrame) -> DataFrame:
    """Compute exact summary statistics for session size, distinct domain and category counts, and duration.

    ``events`` must already be categorised and sessionised.
    """
    time_bound_aggs = {
        "first_micros": ("min", "unix_micros(event_time)"),
        "last_micros": ("max", "unix_micros(event_time)"),
    }
    sessions = summarize_sessions(events, time_bound_aggs)
    measures = {
        "event_count": "event_count",
        "unique_domains": "domain_values",
        "unique_categories": "category_values",
        "duration_minutes": "(last_micros - first_micros) / 1e6 / 60",
    }
    return quantiles.describe(sessions, measures)


def size_distribution(sessions: DataFrame) -> DataFrame:
    """Count sessions by number of events."""
    return sessions.groupBy("event_count").agg(count("*").alias("session_count"))


def duration_histogram(
    sessions: DataFrame, bins: int = 40, max_minutes: float = 240
) -> DataFrame:
    """Build a histogram of session durations in minutes, with values capped at ``max_minutes``."""
    capped_minutes = least(
        seconds_between("session_start", "session_end") / 60, lit(max_minutes)
    )
    return histogram(sessions, capped_minutes, bins, session_count=count("*"))


def _compute_event_gaps(history: DataFrame) -> DataFrame:
    return sessionize(history).filter("gap_seconds IS NOT NULL")


def gap_histogram(
    history: DataFrame, bins: int = 50, max_seconds: float = 3_600
) -> DataFrame:
    """Build a histogram of gaps between a device's consecutive page views, with values capped at ``max_seconds``."""
    return histogram(
        _compute_event_gaps(history),
        least("gap_seconds", lit(max_seconds)),
        bins,
        gap_count=count("*"),
    )


def largest_gaps(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each device's ``top_n`` longest gaps, with the page view that ended each one.

    Spark also applies the rank limit on the map side, so a skewed device key shuffles at most ``top_n`` rows per task.
    """
    gap_window = Window.partitionBy("device_id").orderBy(
        desc("gap_seconds"), "event_time", "event_id"
    )
    top_gaps = (
        _compute_event_gaps(history)
        .withColumn("gap_rank", row_number().over(gap_window))
        .filter(f"gap_rank <= {top_n}")
    )
    return top_gaps.select(
        "device_id", "gap_rank", "event_id", "event_time", "domain", "gap_seconds"
    )
