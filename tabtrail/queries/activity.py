"""Queries on browsing activity across devices by time, site and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.functions.times import DAY_NAMES
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import (
    CATEGORIZED_SESSION_EVENTS_SQL,
    DOMINANT_CATEGORIES_SQL,
    EVENTS_IN_SESSIONS_SQL,
    SESSION_BOUNDS_SQL,
    SITE_MATCHES_SQL,
)
from tabtrail.reports import activity, sketches

UTC_EVENT_TIME_SQL = "make_timestamp(epoch_us(event_time))"


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and session starts by hour of day."""
    return activity.hourly_activity(QueryContext(spark, data_dir).history)


HOURLY_ACTIVITY_SQL = f"""
SELECT hour, count(event_id) AS event_count, count(*) FILTER (session_event_index = 0) AS session_count
FROM range(24) hours(hour) LEFT JOIN ({EVENTS_IN_SESSIONS_SQL}) ON hour = hour({UTC_EVENT_TIME_SQL}) GROUP BY hour
"""


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views by day of week."""
    return activity.weekday_activity(QueryContext(spark, data_dir).history)


WEEKDAY_ACTIVITY_SQL = f"""
SELECT day_of_week_num, dayname(DATE '2024-01-01' + day_of_week_num::INT) AS day_name, count(event_id) AS event_count
FROM range(7) days(day_of_week_num) LEFT JOIN browser_history ON day_of_week_num = isodow({UTC_EVENT_TIME_SQL}) - 1
GROUP BY day_of_week_num
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and sessions per device and day."""
    return activity.daily_activity(QueryContext(spark, data_dir).history)


DAILY_ACTIVITY_SQL = f"""
SELECT device_id, {UTC_EVENT_TIME_SQL}::DATE AS activity_date, count(*) AS event_count,
    count(*) FILTER (session_event_index = 0) AS session_count
FROM ({EVENTS_IN_SESSIONS_SQL}) GROUP BY ALL
"""


def session_start_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts by hour and day of week for the dashboard heatmap."""
    return activity.session_start_heatmap(QueryContext(spark, data_dir).sessions)


SESSION_START_HEATMAP_SQL = f"""
SELECT hour(utc_start) AS hour,
    {", ".join(f"count(*) FILTER (dayname(utc_start) = '{day}') AS {day.lower()}" for day in DAY_NAMES)}
FROM ({SESSION_BOUNDS_SQL}) GROUP BY 1
"""


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most visited domains, with the distinct URL count for each."""
    return activity.top_domains(QueryContext(spark, data_dir).history)


TOP_DOMAINS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, domain)::INT AS domain_rank, domain, count(*) AS visits,
    count(DISTINCT url) AS unique_urls
FROM browser_history WHERE domain IS NOT NULL GROUP BY domain QUALIFY domain_rank <= 20
"""


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most visited URLs across all devices."""
    return activity.top_urls(QueryContext(spark, data_dir).history)


TOP_URLS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, url)::INT AS url_rank, url, count(*) AS visits
FROM browser_history GROUP BY url QUALIFY url_rank <= 20
"""


def url_repeat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct domain, URL and title counts and URL revisit statistics per device."""
    return activity.url_repeat_stats(QueryContext(spark, data_dir).history)


URL_REPEATS_SQL = """
SELECT device_id, count(DISTINCT domain) AS unique_domains, count(DISTINCT url) AS unique_urls,
    count(DISTINCT title) AS unique_titles, count(*) FILTER (visits = 1) AS single_visit_urls,
    unique_urls - single_visit_urls AS repeated_urls, 100 * repeated_urls / unique_urls AS repeated_percent
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, url) AS visits FROM browser_history) GROUP BY device_id
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of page views and the number of sessions in which it is dominant."""
    return activity.category_share(QueryContext(spark, data_dir).categorized)


CATEGORY_SHARE_SQL = f"""
WITH views AS (SELECT category, count(*) AS event_count FROM ({SITE_MATCHES_SQL}) GROUP BY 1),
dominated AS (SELECT dominant_category AS category, count(*) AS sessions FROM ({DOMINANT_CATEGORIES_SQL}) GROUP BY 1)
SELECT category, event_count, round_even(10000 * event_count / sum(event_count) OVER (), 0) / 100 AS share_percent,
    coalesce(sessions, 0) AS dominant_sessions
FROM views LEFT JOIN dominated USING (category)
"""


def category_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views by hour of day for the top six categories."""
    return activity.category_by_hour(QueryContext(spark, data_dir).categorized)


CATEGORY_BY_HOUR_SQL = f"""
WITH views AS (SELECT event_id, category, hour({UTC_EVENT_TIME_SQL}) AS hour FROM ({SITE_MATCHES_SQL})),
largest AS (SELECT category FROM views GROUP BY category ORDER BY count(*) DESC, category LIMIT 6)
SELECT category, hour, count(event_id) AS event_count
FROM (SELECT category, unnest(range(24)) AS hour FROM largest) LEFT JOIN views USING (category, hour) GROUP BY ALL
"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average time gap of each category transition within sessions."""
    return activity.category_transitions(QueryContext(spark, data_dir).categorized)


CATEGORY_TRANSITIONS_SQL = f"""
SELECT previous AS from_category, category AS to_category, count(*) AS switch_count, avg(gap_seconds) AS avg_gap_seconds
FROM ({CATEGORIZED_SESSION_EVENTS_SQL}) WHERE category <> previous GROUP BY ALL
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct domain, URL and title counts per day and overall."""
    return sketches.distinct_counts(QueryContext(spark, data_dir).history)


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with at least 0.2% of all page views, without counting every distinct URL."""
    return sketches.frequent_urls(QueryContext(spark, data_dir).history)


FREQUENT_URLS_SQL = """
SELECT url, count(*) AS approx_visits, (SELECT count(*) FROM browser_history) AS total_events
FROM browser_history GROUP BY url HAVING 500 * count(*) >= (SELECT count(*) FROM browser_history)
"""
