"""Nearest-in-time join of page views and memory samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tabtrail.errors import require_setting
from tabtrail.functions.times import SECOND, floor_to
from tabtrail.operators.skew import SkewSplits, with_neighbours
from tabtrail.operators.timeline import (
    TIME_BUCKET_WIDTH,
    DEVICE_KEY,
    time_bucket_column,
    explode_time_buckets,
    with_time_bucket,
)
from tabtrail.operators.validation import require_columns
from tabtrail.sources.schemas import MEMORY_COLUMNS
from tabtrail.sources.tables import create_local_dataframe

_PROBE_EVENT_LIMIT = 256

# Sort columns for the union of events and samples, mapped to their SQL expressions for event rows.
_EVENT_SORT_EXPRS = {
    "_at": "unix_micros(event_time)",
    "_is_event": "true",
    "_tie": "event_id",
}


def tolerance_micros(tolerance_seconds: float) -> int:
    """Validate that the tolerance is positive and convert it to microseconds."""
    require_setting(tolerance_seconds > 0, "tolerance_seconds must be positive")
    return max(1, round(tolerance_seconds * SECOND))


def _event_sort_columns() -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in _EVENT_SORT_EXPRS.items()]


def _union_events_and_samples(
    events: DataFrame,
    samples: DataFrame,
    tolerance: int,
    values: Sequence[str],
    keys: Sequence[str],
    cell_width: int,
) -> DataFrame:
    sample_micros = unix_micros("sample_time")
    sample_rows = samples.select(
        *keys,
        explode_time_buckets(
            sample_micros - tolerance, sample_micros + tolerance, cell_width
        ),
        sample_micros.alias("_at"),
        lit(False).alias("_is_event"),
        col("sample_id").alias("_tie"),
        struct(sample_micros.alias("_at"), *values).alias("_sample"),
    )
    event_rows = with_time_bucket(events, "event_time", cell_width).select(
        "*", *_event_sort_columns()
    )
    return event_rows.unionByName(sample_rows, allowMissingColumns=True)


def compute_alignment_skew_splits(
    sampled_events: DataFrame,
    sampled_samples: DataFrame,
    tolerance_seconds: float,
    cell_width: int = TIME_BUCKET_WIDTH,
) -> SkewSplits:
    """Compute skew splits for aligning events and samples by device, using rows selected by ``is_sampled``."""
    combined = _union_events_and_samples(
        sampled_events,
        sampled_samples,
        tolerance_micros(tolerance_seconds),
        (),
        DEVICE_KEY,
        cell_width,
    )
    return SkewSplits.from_sample(
        combined, [*DEVICE_KEY, time_bucket_column(cell_width)], list(_EVENT_SORT_EXPRS)
    )


def to_event_skew_splits(lanes: SkewSplits) -> SkewSplits:
    """Adapt the skew splits for downstream steps that process only events, keeping the same boundaries."""
    return replace(lanes, order=_event_sort_columns())


def align_nearest(
    events: DataFrame,
    samples: DataFrame,
    tolerance_seconds: float = 5,
    values: Sequence[str] = MEMORY_COLUMNS,
    keys: Sequence[str] = DEVICE_KEY,
    cell_width: int = TIME_BUCKET_WIDTH,
    lanes: SkewSplits | None = None,
) -> DataFrame:
    """Add the ``values`` of the nearest sample within the tolerance to each event, or nulls if none matches.

    Distance ties resolve to the earlier sample. Among samples with the same timestamp, the largest
    ``sample_id`` is used at or before the event and the smallest after it.

    Events and samples are sorted together per time bucket, and each event is compared with the previous and
    next sample. This takes one shuffle and generates no candidate pairs, regardless of sample density. Only
    samples within the tolerance of a bucket boundary are replicated to two buckets.
    """
    tolerance = tolerance_micros(tolerance_seconds)
    require_columns(events, [*keys, "event_id", "event_time"], "the events")
    require_columns(
        samples, [*keys, "sample_id", "sample_time", *values], "the samples"
    )

    combined = _union_events_and_samples(
        events, samples, tolerance, values, keys, cell_width
    )
    with_adjacent_samples = with_neighbours(
        combined,
        [*keys, time_bucket_column(cell_width)],
        list(_EVENT_SORT_EXPRS),
        "_sample",
        lanes,
    )
    nearest_sample = F.expr(
        f"""CASE WHEN _at - _before._at <= least({tolerance}, _after._at - _at) THEN _before
                 WHEN _after._at - _at <= {tolerance} THEN _after END"""
    )
    aligned_events = with_adjacent_samples.filter("_is_event").withColumn(
        "_sample", nearest_sample
    )
    return aligned_events.select(
        *events.columns, *(f"_sample.{name}" for name in values)
    )


def has_any_match(
    events: DataFrame, samples: DataFrame, tolerance_seconds: float = 5
) -> bool:
    """Return whether ``align_nearest`` would match at least one event.

    Probing a few events with a broadcast join almost always finds a match without a shuffle. If it does not,
    fall back to aligning all events.
    """
    tolerance = tolerance_micros(tolerance_seconds)
    event_micros = col("event_micros")
    sample_micros = col("sample_micros")
    probe_rows = events.select("device_id", unix_micros("event_time")).take(
        _PROBE_EVENT_LIMIT
    )
    probe_times = [micros for _, micros in probe_rows if micros is not None]
    time_range = (
        min(probe_times, default=0) - tolerance,
        max(probe_times, default=0) + tolerance,
    )
    samples_in_range = samples.filter(
        col("sample_time").between(
            *(timestamp_micros(lit(bound)) for bound in time_range)
        )
    )
    sample_times = samples_in_range.selectExpr(
        "device_id", "unix_micros(sample_time) AS sample_micros"
    )
    probe_events = create_local_dataframe(
        events.sparkSession, probe_rows, "event_device bigint, event_micros bigint"
    )
    probe_events = probe_events.select(
        "*",
        explode_time_buckets(
            event_micros - tolerance, event_micros + tolerance, tolerance
        ),
    )
    is_same_bucket = floor_to(sample_micros, tolerance) == col(
        time_bucket_column(tolerance)
    )
    join_condition = (
        F.expr("device_id = event_device")
        & is_same_bucket
        & (F.abs(sample_micros - event_micros) <= tolerance)
    )
    # Unlike isEmpty, take stops at the first partition that contains a match.
    if sample_times.join(broadcast(probe_events), join_condition, "left_semi").take(1):
        return True
    return (
        not align_nearest(events, samples, tolerance_seconds, ["sample_id"])
        .dropna(subset="sample_id")
        .isEmpty()
    )
