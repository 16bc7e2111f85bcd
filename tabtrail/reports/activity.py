"""Browsing activity reports by time, domain, URL and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lit,
)

from tabtrail.functions.times import DAY_NAMES, utc_date, utc_hour, utc_weekday
from tabtrail.operators.sessions import (
    compute_session_bounds,
    count_session_categories,
    sessionize,
)
from tabtrail.operators.tallies import fill_missing_range, rank_top_n

HOURS_PER_DAY = 24


def _events_and_session_starts(
    history: DataFrame, inactivity_minutes: float
) -> DataFrame:
    """Union page views with session starts so that a single aggregation can count both."""
    starts = compute_session_bounds(history, inactivity_minutes).selectExpr(
        "device_id", "session_start", "true"
    )
    return history.selectExpr("device_id", "event_time", "false AS is_start").union(
        starts
    )


def _event_and_session_counts() -> list[Column]:
    return [
        expr("count_if(NOT is_start) AS event_count"),
        expr("count_if(is_start) AS session_count"),
    ]


def hourly_activity(history: DataFrame, inactivity_minutes: float = 15) -> DataFrame:
    """Count page views and session starts for each of the 24 hours of the day."""
    by_hour = _events_and_session_starts(history, inactivity_minutes).groupBy(
        utc_hour("event_time").alias("hour")
    )
    return fill_missing_range(
        by_hour.agg(*_event_and_session_counts()),
        "hour",
        HOURS_PER_DAY,
        ["event_count", "session_count"],
    )


def daily_activity(history: DataFrame, inactivity_minutes: float = 15) -> DataFrame:
    """Count page views and session starts per device and date."""
    date = utc_date("event_time").alias("activity_date")
    return (
        _events_and_session_starts(history, inactivity_minutes)
        .groupBy("device_id", date)
        .agg(*_event_and_session_counts())
    )


def weekday_activity(history: DataFrame) -> DataFrame:
    """Count page views for each of the seven days of the week."""
    counts = history.groupBy(utc_weekday("event_time").alias("day_of_week_num")).agg(
        count("*").alias("event_count")
    )
    day_name = get(lit(list(DAY_NAMES)), col("day_of_week_num").cast("int")).alias(
        "day_name"
    )
    filled_counts = fill_missing_range(
        counts, "day_of_week_num", len(DAY_NAMES), ["event_count"]
    )
    return filled_counts.select("day_of_week_num", day_name, "event_count")


def session_start_heatmap(sessions: DataFrame) -> DataFrame:
    """Count session starts by hour, pivoted to one column per weekday."""
    starts = sessions.select(
        utc_hour("session_start").alias("hour"),
        utc_weekday("session_start").alias("day"),
    )
    return starts.groupBy("hour").agg(
        *(
            expr(f"count_if(day = {day_index}) AS {day_name.lower()}")
            for day_index, day_name in enumerate(DAY_NAMES)
        )
    )


def top_domains(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most visited domains, as stored, with their distinct URL counts."""
    counts = (
        history.dropna(subset="domain")
        .groupBy("domain")
        .agg(count("*").alias("visits"), count_distinct("url").alias("unique_urls"))
    )
    return rank_top_n(counts, "visits", "domain", top_n, "domain_rank")


def top_urls(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most visited URLs."""
    return rank_top_n(
        history.groupBy("url").agg(count("*").alias("visits")),
        "visits",
        "url",
        top_n,
        "url_rank",
    )


def url_repeat_stats(history: DataFrame) -> DataFrame:
    """Count distinct domains, URLs and titles per device, along with single-visit and revisited URLs."""
    return (
        history.unpivot("device_id", ["domain", "url", "title"], "field", "value")
        .dropna(subset="value")
        .groupBy("device_id", "field", "value")
        .agg(count("*").alias("visits"))
        .groupBy("device_id")
        .agg(
            *(
                expr(f"count_if(field = '{field}') AS unique_{field}s")
                for field in ("domain", "url", "title")
            ),
            expr("count_if(field = 'url' AND visits = 1) AS single_visit_urls"),
            expr("count_if(field = 'url' AND visits > 1) AS repeated_urls"),
        )
        .selectExpr(
            "*", "try_divide(100 * repeated_urls, unique_urls) AS repeated_percent"
        )
    )


def category_share(
    categorized_events: DataFrame, inactivity_minutes: float = 15
) -> DataFrame:
    """Compute each category's share of page views and the number of sessions where it is dominant."""
    counts = (
        count_session_categories(categorized_events, inactivity_minutes)
        .groupBy("category")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_if("is_dominant").alias("dominant_sessions"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per category.
    share = 100 * col("event_count") / F.sum("event_count").over(Window.partitionBy())
    return counts.select(
        "category",
        "event_count",
        bround(share, 2).alias("share_percent"),
        "dominant_sessions",
    )


def category_by_hour(categorized_events: DataFrame, top_n: int = 6) -> DataFrame:
    """Count page views in each of the 24 hours for the ``top_n`` most viewed categories."""
    by_category = (
        categorized_events.groupBy("category", utc_hour("event_time").alias("hour"))
        .agg(count("*").alias("views"))
        .groupBy("category")
        .agg(
            F.sum("views").alias("views"),
            expr("map_from_entries(collect_list((hour, views))) AS by_hour"),
        )
    )
    return (
        by_category.orderBy(desc("views"), "category")
        .limit(top_n)
        .selectExpr(
            "category", "by_hour", f"explode(sequence(0L, {HOURS_PER_DAY - 1})) AS hour"
        )
        .selectExpr("category", "hour", "coalesce(by_hour[hour], 0) AS event_count")
    )


def category_transitions(
    categorized_events: DataFrame, inactivity_minutes: float = 15
) -> DataFrame:
    """Compute the count and mean time gap of within-session transitions between different categories."""
    return (
        sessionize(categorized_events, inactivity_minutes, carry=["category"])
        .filter("session_event_index > 0 AND category <> previous_category")
        .groupBy(
            col("previous_category").alias("from_category"),
            col("category").alias("to_category"),
        )
        .agg(
            count("*").alias("switch_count"),
            avg("gap_seconds").alias("avg_gap_seconds"),
        )
    )
