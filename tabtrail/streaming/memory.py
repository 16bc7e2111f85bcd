"""Streaming jobs for memory readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tabtrail.functions.times import MINUTE, floor_to
from tabtrail.operators.advice import HEAVY_RAM_PERCENT
from tabtrail.plans.incremental import update_matches
from tabtrail.sources import schemas
from tabtrail.sources.memory_log import (
    parse_lines,
    get_quarantined_lines,
    get_valid_readings,
)
from tabtrail.sources.store import Batch, Store, Table
from tabtrail.streaming.runner import write_stream_to_store

_WINDOW_KEYS = ("device_id", "window_start")

READINGS = Table("readings", schemas.READINGS, time="sample_time")
QUARANTINE = Table("quarantine", schemas.QUARANTINE)
PARTIAL_WINDOW_TOTALS = Table(
    "window_parts", schemas.MEMORY_WINDOWS, time="window_start"
)
ALERTS = Table("alerts", schemas.MEMORY_WINDOWS, key=_WINDOW_KEYS, time="window_start")


def ingest_logs(
    lines_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Parse log lines, appending valid ones to ``READINGS`` and the rest, with their raw text, to ``QUARANTINE``."""

    def route_lines(batch: Batch, batch_df: DataFrame) -> None:
        parsed_df = parse_lines(batch_df).persist()
        try:
            batch.write(READINGS, get_valid_readings(parsed_df))
            batch.write(QUARANTINE, get_quarantined_lines(parsed_df))
        finally:
            parsed_df.unpersist()

    return write_stream_to_store(lines_df, store, route_lines, interval)


def align_streams(
    history_df: DataFrame,
    samples_df: DataFrame,
    store: Store,
    tolerance_seconds: float = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each page view's nearest memory sample into ``MATCHES``.

    A closer sample replaces the existing match, however late it arrives.
    """
    views_df = history_df.select(struct(*schemas.EVENTS.names).alias("event"))
    readings_df = samples_df.select(struct(*schemas.SAMPLES.names).alias("sample"))

    def upsert_matches(batch: Batch, batch_df: DataFrame) -> None:
        feed_dfs = (
            batch_df.dropna(subset=feed).select(f"{feed}.*")
            for feed in ("event", "sample")
        )
        update_matches(batch, *feed_dfs, tolerance_seconds)

    return write_stream_to_store(
        views_df.unionByName(readings_df, allowMissingColumns=True),
        store,
        upsert_matches,
        interval,
    )


def alert_on_high_usage(
    samples_df: DataFrame,
    store: Store,
    threshold_percent: float = HEAVY_RAM_PERCENT,
    window_minutes: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row into ``ALERTS`` per device and window whose peak memory usage exceeds ``threshold_percent``.

    Each batch stores partial aggregates for every window, since a late sample can push a window over the threshold.
    """
    window_start = timestamp_micros(
        floor_to(unix_micros("sample_time"), window_minutes * MINUTE)
    ).alias("window_start")

    def upsert_alerts(batch: Batch, batch_df: DataFrame) -> None:
        partial_totals_df = batch_df.groupBy(*_WINDOW_KEYS).agg(
            count("*").alias("sample_count"),
            count_if(col("usage_percent") > threshold_percent).alias("heavy_samples"),
            F.max("usage_percent").alias("max_usage_percent"),
            avg("used_mb").alias("avg_used_mb"),
        )
        new_totals = batch.write(PARTIAL_WINDOW_TOTALS, partial_totals_df)
        window_totals_df = (
            batch.read(
                PARTIAL_WINDOW_TOTALS,
                new_totals.days,
                new_totals.rows.select(*_WINDOW_KEYS),
            )
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.sum("sample_count").alias("sample_count"),
                F.sum("heavy_samples").alias("heavy_samples"),
                F.max("max_usage_percent").alias("max_usage_percent"),
                expr(
                    "sum(avg_used_mb * sample_count) / sum(sample_count) AS avg_used_mb"
                ),
            )
        )
        batch.write(
            ALERTS,
            window_totals_df.filter(col("max_usage_percent") > threshold_percent),
        )

    return write_stream_to_store(
        samples_df.select("device_id", window_start, "usage_percent", "used_mb"),
        store,
        upsert_alerts,
        interval,
    )
