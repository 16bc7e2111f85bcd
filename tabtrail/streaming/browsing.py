"""Streaming jobs for the browser history feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import StreamingQuery

from tabtrail.operators.categories import Categorizer
from tabtrail.operators.changes import (
    expand_days,
    merge_sessions,
    get_replaced_sessions,
    explode_session_cells,
    collect_session_days,
)
from tabtrail.operators.sessions import aggregate_activity_spans, threshold_micros
from tabtrail.operators.skew import join_lookup
from tabtrail.operators.timeline import time_bucket_column, with_time_bucket
from tabtrail.operators.versions import get_earliest_rows
from tabtrail.sources import schemas
from tabtrail.sources.scratch import materialize, session_setting
from tabtrail.sources.store import Batch, Store, Table
from tabtrail.streaming.runner import write_stream_to_store

_VIEW_DEDUP_KEYS = ["device_id", "event_time", "url"]
_COUNT_PARTITIONS = 8

VIEWS = Table("views", schemas.BROWSER_HISTORY, time="event_time")
DOMAIN_SPANS = Table("domain_spans", schemas.DOMAIN_SPANS, time="span_start")
SESSIONS = Table(
    "sessions",
    schemas.LIVE_SESSIONS,
    key=("device_id", "session_start"),
    time="session_start",
    until="session_end",
)
ACTIVITY = Table(
    "activity",
    schemas.CATEGORY_ACTIVITY,
    key=("window_start", "category"),
    time="window_start",
)


def deduplicate_views(
    history_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate page views by device, event time and URL, appending the first row received to ``VIEWS``.

    Duplicates share an event time however late they arrive, so only the batch's day partitions are checked.
    """

    def append_new_views(batch: Batch, batch_df: DataFrame) -> None:
        existing_df = batch.read(VIEWS, VIEWS.days_of(batch_df))
        deduplicated_df = get_earliest_rows(
            batch_df, _VIEW_DEDUP_KEYS, ["received_at", "event_id"]
        )
        batch.write(
            VIEWS, deduplicated_df.join(existing_df, _VIEW_DEDUP_KEYS, "left_anti")
        )

    return write_stream_to_store(history_df, store, append_new_views, interval)


def _add_session_metrics(
    sessions_df: DataFrame,
    spans_df: DataFrame,
    categorizer: Categorizer,
    bucket_width: int,
) -> DataFrame:
    """Add ``unique_domains`` and ``dominant_category`` to sessions from the domain spans in their time buckets."""
    session_columns = ["device_id", "session_start", "session_end", "event_count"]
    session_buckets_df = sessions_df.select(
        *session_columns, explode_session_cells(bucket_width)
    )
    views_df = with_time_bucket(spans_df, "span_start", bucket_width).withColumnRenamed(
        "event_count", "views"
    )
    domain_counts_df = (
        join_lookup(
            views_df,
            session_buckets_df,
            ["device_id", time_bucket_column(bucket_width)],
        )
        .groupBy(*session_columns, "domain")
        .agg(F.sum("views").alias("views"))
    )
    return (
        categorizer.categorize(domain_counts_df)
        .groupBy(*session_columns, "category")
        .agg(F.sum("views").alias("views"), count("domain").alias("domains"))
        .groupBy(*session_columns)
        .agg(
            F.sum("domains").alias("unique_domains"),
            expr("min_by(category, (-views, category)) AS dominant_category"),
        )
    )


def track_sessions(
    history_df: DataFrame,
    categorizer: Categorizer,
    store: Store,
    inactivity_minutes: float = 15,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each device's events and upsert the sessions, including open ones, into ``SESSIONS``.

    Events are stored only as counts per time bucket and domain. A late event may extend or merge sessions; the
    affected sessions are recomputed and the superseded ones are deleted.
    """
    bucket_width = threshold_micros(inactivity_minutes)

    def upsert_sessions(batch: Batch, batch_df: DataFrame) -> None:
        new_spans = batch.write(
            DOMAIN_SPANS,
            aggregate_activity_spans(
                batch_df, inactivity_minutes, ["device_id", "domain"]
            ),
        )
        existing_df = batch.read(
            SESSIONS,
            expand_days(new_spans.days, 2 * bucket_width),
            new_spans.rows.select("device_id"),
        )
        sessions_df = materialize(
            merge_sessions(existing_df, new_spans.rows, inactivity_minutes)
        )
        changed_df = sessions_df.filter("has_new_events")
        enriched_df = _add_session_metrics(
            changed_df,
            batch.read(DOMAIN_SPANS, collect_session_days(changed_df)),
            categorizer,
            bucket_width,
        )
        batch.write(SESSIONS, enriched_df, deleted=get_replaced_sessions(sessions_df))

    return write_stream_to_store(
        history_df.select("device_id", "event_time", "domain"),
        store,
        upsert_sessions,
        interval,
    )


def count_categories(
    history_df: DataFrame,
    categorizer: Categorizer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert hourly page view counts per category into ``ACTIVITY``.

    The state is only one count per hour and category, so it can stay in Spark's state store indefinitely.
    """
    counts_df = (
        categorizer.categorize(history_df)
        .groupBy(window("event_time", "1 hour"), "category")
        .agg(count("*").alias("event_count"))
        .selectExpr("window.start AS window_start", "category", "event_count")
    )
    with session_setting(
        history_df.sparkSession, "spark.sql.shuffle.partitions", _COUNT_PARTITIONS
    ):
        return write_stream_to_store(
            counts_df,
            store,
            lambda batch, batch_df: batch.write(ACTIVITY, batch_df),
            interval,
            "update",
        )
