"""Incrementally update matches and gold session features from new or late-arriving page views and memory samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    flatten,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tabtrail.functions.times import MINUTE, epoch_day
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.changes import (
    CellFilter,
    expand_days,
    merge_sessions,
    get_replaced_sessions,
    explode_session_cells,
    collect_session_days,
    get_affected_cells,
    within_cells,
)
from tabtrail.operators.features import events_from_feeds, session_features
from tabtrail.operators.nearest import align_nearest, tolerance_micros
from tabtrail.operators.sessions import (
    SESSION_KEY,
    aggregate_activity_spans,
    threshold_micros,
)
from tabtrail.operators.timeline import time_bucket_column
from tabtrail.operators.validation import require_unique_key
from tabtrail.sources import schemas
from tabtrail.sources.scratch import materialize
from tabtrail.sources.store import Batch, Store, Table, WriteResult

EVENTS = Table("events", schemas.EVENTS, time="event_time")
SAMPLES = Table("samples", schemas.SAMPLES, time="sample_time")
MATCHES = Table("matches", schemas.MATCHES, key=("event_id",), time="event_time")

# Keyed by start time rather than session ID, so that renumbering a session is a single-row update.
FEATURES = Table(
    "session_features",
    schemas.SESSION_FEATURES,
    key=("device_id", "session_start"),
    time="session_start",
    until="session_end",
)
# Per-device session counts, used to assign new session IDs without reading older sessions.
SESSION_COUNTS = Table("session_counts", schemas.SESSION_COUNTS, key=("device_id",))


def _may_have_duplicates(keys: DataFrame) -> bool:
    """Check for duplicates by shuffling only row hashes. Hash collisions can cause false positives."""
    return keys.groupBy(xxhash64(*keys.columns)).count().filter("count > 1").count() > 0


def _append_new_rows(
    batch: Batch, table: Table, rows: DataFrame, id_col: str
) -> WriteResult:
    """Idempotently append rows, skipping any that are already stored.

    Duplicates are rare, so the rows are written optimistically and their IDs are then checked in the store. The
    write is rolled back and retried with deduplication only if that check finds possible duplicates.
    """
    key_cols = ["device_id", id_col]
    rows = rows.select(*table.schema.names)
    write_result, rollback = batch.try_write(table, rows)
    days = table.days_of(write_result)
    if not _may_have_duplicates(batch.read(table, days).select(*key_cols)):
        return write_result
    rollback()
    existing_keys = batch.read(table, days).select(*key_cols)
    return batch.write(
        table,
        rows.dropDuplicates(key_cols).join(
            existing_keys.hint("merge"), key_cols, "left_anti"
        ),
    )


def _append_feeds(
    batch: Batch, events: DataFrame, samples: DataFrame
) -> tuple[WriteResult, WriteResult]:
    return _append_new_rows(batch, EVENTS, events, "event_id"), _append_new_rows(
        batch, SAMPLES, samples, "sample_id"
    )


def _shift_timestamp(time: str, micros: int) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def _materialize_with_affected_days(
    events: DataFrame, tolerance: int
) -> tuple[DataFrame, set[int]]:
    """Materialize the events and collect the days within ``tolerance`` of any event.

    The size of the collected set is bounded by the date range, not the row count.
    """
    observation = Observation()
    days = sequence(
        *(
            epoch_day(_shift_timestamp("event_time", micros))
            for micros in (-tolerance, tolerance)
        )
    )
    materialized = materialize(
        events.observe(observation, flatten(collect_set(days)).alias("days"))
    )
    return materialized, set(observation.get["days"])


def update_matches(
    batch: Batch, events: DataFrame, samples: DataFrame, tolerance_seconds: float = 5
) -> None:
    """Append new rows from both feeds, match the new events and rematch existing ones in affected time buckets."""
    tolerance = tolerance_micros(tolerance_seconds)
    width = max(MINUTE, tolerance)
    snapshot = batch.snapshot()
    new_events, new_samples = _append_feeds(batch, events, samples)
    days = expand_days(new_events.days | new_samples.days, width + 2 * tolerance)
    event_buckets = get_affected_cells(
        new_events.rows, "event_time", "event_time", width
    )
    sample_buckets = get_affected_cells(
        new_samples.rows, "sample_time", "sample_time", width, tolerance
    )
    affected_buckets = event_buckets.union(sample_buckets).distinct()
    events_to_rematch = within_cells(
        snapshot.read(EVENTS, days), "event_time", affected_buckets, width
    )
    valid_new_events = new_events.rows.dropna(subset=["device_id", "event_time"])
    affected_events, sample_days = _materialize_with_affected_days(
        valid_new_events.unionByName(events_to_rematch), tolerance
    )
    bucket_filter = CellFilter(
        get_affected_cells(
            affected_events, "event_time", "event_time", width, tolerance
        ),
        width,
    )
    candidates = bucket_filter.thin(batch.read(SAMPLES, sample_days), "sample_time")
    batch.write(
        MATCHES,
        align_nearest(
            affected_events,
            candidates,
            tolerance_seconds,
            ["sample_id", *schemas.MEMORY_COLUMNS],
        ),
    )


def sync_features(
    store: Store,
    batch_name: str,
    events: DataFrame,
    samples: DataFrame,
    categorizer: Categorizer,
    tolerance_seconds: float = 5,
    inactivity_minutes: float = 15,
) -> bool:
    """Idempotently apply one batch of both feeds to ``FEATURES``. Return whether it was applied.

    Only sessions affected by the new rows are recomputed. Later sessions of the same device may be renumbered,
    sessions merged into others are deleted, and all other rows are unchanged. Sessions that ended before the
    batch's first day are not read. Rows already ingested under any batch name are ignored.
    The tolerance and inactivity threshold must stay the same for the lifetime of a store.
    """
    return store.apply(
        batch_name,
        lambda batch: _update_features(
            batch, events, samples, categorizer, tolerance_seconds, inactivity_minutes
        ),
    )


def _update_features(
    batch: Batch,
    events: DataFrame,
    samples: DataFrame,
    categorizer: Categorizer,
    tolerance_seconds: float,
    inactivity_minutes: float,
) -> None:
    tolerance = tolerance_micros(tolerance_seconds)
    width = threshold_micros(inactivity_minutes)
    new_events, new_samples = _append_feeds(batch, events, samples)
    if not new_events.days and not new_samples.days:
        return
    start_day = min(
        expand_days(new_events.days | new_samples.days, max(width, tolerance))
    )
    spans = materialize(
        _aggregate_feed_spans(new_events.rows, new_samples.rows, inactivity_minutes)
    )
    recent_sessions = batch.read(
        FEATURES,
        {max(day, start_day) for day in batch.days(FEATURES)},
        spans.select("device_id"),
    )
    existing_sessions = materialize(
        recent_sessions.filter(epoch_day("session_end") >= start_day)
    )

    merged_sessions = merge_sessions(
        existing_sessions, spans.filter("is_event"), inactivity_minutes
    )
    sample_buckets = get_affected_cells(
        spans.filter("NOT is_event"), "span_start", "span_end", width, tolerance
    )
    sessions = materialize(
        _offset_session_ids(
            _flag_changed_sessions(merged_sessions, sample_buckets, width),
            existing_sessions,
            batch.read(SESSION_COUNTS),
        )
    )
    affected_ranges = _expand_session_bounds(sessions.filter("is_changed"), tolerance)
    days = collect_session_days(affected_ranges)
    bucket_filter = CellFilter(
        get_affected_cells(affected_ranges, "session_start", "session_end", width),
        width,
    )

    # The filter can also pass events from unchanged sessions. The join below drops the resulting partial sessions.
    feeds = (
        bucket_filter.thin(batch.read(table, days), table.time)
        for table in (EVENTS, SAMPLES)
    )
    recomputed = session_features(
        events_from_feeds(*feeds, categorizer, tolerance_seconds, inactivity_minutes)
    )
    updated_features = materialize(
        recomputed.selectExpr("*", "true AS is_changed")
        .unionByName(existing_sessions.selectExpr("*", "false AS is_changed"))
        .withColumnRenamed("session_id", "stored_id")
        .join(
            sessions.select(*FEATURES.key, "is_changed", "session_id"),
            [*FEATURES.key, "is_changed"],
        )
    )
    require_unique_key(updated_features, SESSION_KEY, "the feature table")
    batch.write(
        FEATURES,
        updated_features.filter("is_changed OR session_id <> stored_id"),
        deleted=get_replaced_sessions(sessions),
    )
    batch.write(
        SESSION_COUNTS,
        sessions.groupBy("device_id").agg(F.max("session_id").alias("session_count")),
    )


def _aggregate_feed_spans(
    events: DataFrame, samples: DataFrame, inactivity_minutes: float
) -> DataFrame:
    """Run ``aggregate_activity_spans`` on both feeds, tagged by ``is_event``, to help identify affected sessions."""
    event_times = events.selectExpr("device_id", "event_time", "true AS is_event")
    sample_times = samples.selectExpr(
        "device_id", "sample_time AS event_time", "false AS is_event"
    )
    return aggregate_activity_spans(
        event_times.union(sample_times), inactivity_minutes, ["device_id", "is_event"]
    )


def _expand_session_bounds(sessions: DataFrame, margin: int) -> DataFrame:
    """Extend each session by ``margin`` microseconds at both ends."""
    shifts = {"session_start": -margin, "session_end": margin}
    return sessions.withColumns(
        {bound: _shift_timestamp(bound, micros) for bound, micros in shifts.items()}
    )


def _offset_session_ids(
    sessions: DataFrame, existing_sessions: DataFrame, counts: DataFrame
) -> DataFrame:
    """Offset each device's session IDs by the number of its sessions that precede ``existing_sessions``."""
    candidate_offsets = existing_sessions.selectExpr(
        "device_id", "session_id - 1 AS session_count"
    ).unionByName(counts)
    offsets = candidate_offsets.groupBy("device_id").agg(
        F.min("session_count").alias("offset")
    )
    with_offsets = sessions.join(offsets, "device_id", "left")
    return with_offsets.withColumn(
        "session_id", expr("session_id + coalesce(offset, 0)")
    ).drop("offset")


def _flag_changed_sessions(
    merged_sessions: DataFrame, sample_buckets: DataFrame, width: int
) -> DataFrame:
    """Add ``is_changed``: whether a session has new events or overlaps a time bucket affected by new samples."""
    return (
        merged_sessions.select("*", explode_session_cells(width))
        .join(
            sample_buckets.distinct().selectExpr("*", "true AS is_sampled"),
            ["device_id", time_bucket_column(width)],
            "left",
        )
        .groupBy(*merged_sessions.columns)
        .agg(expr("has_new_events OR count(is_sampled) > 0 AS is_changed"))
    )
