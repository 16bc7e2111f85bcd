"""Summary metrics for the full browsing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, count, sha2, struct, to_json, unhex

from tabtrail.functions.times import seconds_between
from tabtrail.operators import quantiles
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.sessions import compute_session_bounds
from tabtrail.operators.tallies import combine_summaries


def _compute_page_view_metrics(history: DataFrame) -> DataFrame:
    """Count distinct URLs, duplicates and missing URLs in the report's only scan of the URL column.

    Rows are aggregated by page view, then by URL. Text columns are shuffled as SHA-256 digests.
    """
    details = to_json(struct("title", "domain", "visit_count"))
    digests = (
        unhex(sha2(column, 256)).alias(name)
        for name, column in {"url": "url", "details": details}.items()
    )
    view_counts = (
        history.groupBy("device_id", "event_time", *digests)
        .agg(count("*").alias("events"))
        .groupBy("device_id", "event_time", "url")
        .agg(F.sum("events").alias("events"), count("*").alias("variants"))
    )
    url_counts = view_counts.groupBy("url").agg(
        *(F.sum(n).alias(n) for n in ("events", "variants")), count("*").alias("views")
    )
    return url_counts.selectExpr(
        "count(url) AS unique_urls",
        "coalesce(sum(events - variants), 0) AS duplicate_rows",
        "coalesce(sum(events - views), 0) AS duplicate_events",
        "coalesce(sum(events) FILTER (WHERE url IS NULL), 0) AS missing_urls",
    )


def history_overview(
    history: DataFrame,
    aligned_events: DataFrame,
    categorizer: Categorizer,
    inactivity_minutes: float = 15,
) -> DataFrame:
    """Compute 15 metrics covering volume, sessions, duplicates, nulls and memory usage (from ``aligned_events``)."""
    volume_stats = categorizer.categorize(history.groupBy("domain").count()).selectExpr(
        "coalesce(sum(count), 0) AS total_events",
        "count(domain) AS unique_domains",
        "count(DISTINCT category) AS unique_categories",
        "coalesce(sum(count) FILTER (WHERE domain IS NULL), 0) AS missing_domains",
    )
    duration_minutes = seconds_between("session_start", "session_end") / 60
    session_stats = compute_session_bounds(history, inactivity_minutes).agg(
        count("*").alias("total_sessions"),
        bround(avg("event_count"), 2).alias("avg_events_per_session"),
        bround(avg(duration_minutes), 2).alias("avg_session_duration_minutes"),
    )
    ranked_usage = quantiles.rank_distinct_values(aligned_events, [], "usage_percent")
    memory_stats = ranked_usage.agg(
        quantiles.mean().alias("mean_ram_usage"),
        quantiles.quantile(0.5).alias("median_ram_usage"),
        F.max("value").alias("max_ram_usage"),
        quantiles.count_outliers(ranked_usage).alias("ram_outliers"),
    )
    return combine_summaries(
        volume_stats, session_stats, _compute_page_view_metrics(history), memory_stats
    ).select(
        *("total_events", "unique_domains", "unique_urls", "unique_categories"),
        *session_stats.columns,
        *("duplicate_rows", "duplicate_events", "missing_domains", "missing_urls"),
        *memory_stats.columns,
    )
