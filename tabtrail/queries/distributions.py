"""Queries on the distributions of session sizes, session durations and gaps between events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import (
    CATEGORIZED_SESSION_EVENTS_SQL,
    EVENT_GAPS_SQL,
    SESSION_BOUNDS_SQL,
)
from tabtrail.reports import pacing

# Summary statistics for column x of the {values} subquery, grouped by measure.
DESCRIBE_SQL = """
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM ({values}) GROUP BY measure
"""

# Histogram of column x of the {values} subquery, computing the {counts} aggregates over {bins} equal-width bins.
HISTOGRAM_SQL = """
WITH present AS (SELECT * FROM ({values}) WHERE x IS NOT NULL),
ends AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM present HAVING count(*) > 0
), binned AS (
    SELECT *, least(floor((x - (SELECT lo FROM ends)) * {bins} / (SELECT hi - lo FROM ends)), {bins} - 1) AS place
    FROM present
)
SELECT bin, lo + bin * (hi - lo) / {bins} AS bin_start, lo + (bin + 1) * (hi - lo) / {bins} AS bin_end, {counts}
FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM ends) LEFT JOIN binned ON bin = place GROUP BY bin, lo, hi
"""


def session_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts, sizes and durations for inactivity thresholds of 5, 15, 30 and 60 minutes."""
    return pacing.threshold_sweep(QueryContext(spark, data_dir).history)


THRESHOLD_SWEEP_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (gap_seconds > 60 * threshold_minutes)
        OVER (PARTITION BY threshold_minutes, device_id ORDER BY event_time, event_id) AS session_id
    FROM (SELECT *, unnest([5, 15, 30, 60]) AS threshold_minutes FROM ({EVENT_GAPS_SQL}))
), sessions AS (
    SELECT threshold_minutes, count(*) AS size, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
    FROM numbered GROUP BY threshold_minutes, device_id, session_id
)
SELECT threshold_minutes, count(*) AS session_count, avg(size) AS avg_events, max(size) AS max_events,
    median(seconds) AS median_duration_seconds
FROM sessions GROUP BY threshold_minutes
"""


def session_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for session size, distinct domain and category counts, and duration."""
    return pacing.describe_sessions(QueryContext(spark, data_dir).sessionized)


SESSION_STATISTICS_SQL = DESCRIBE_SQL.format(values=f"""
    SELECT unnest(['event_count', 'unique_domains', 'unique_categories', 'duration_minutes']) AS measure,
        unnest([count(*), count(DISTINCT domain), count(DISTINCT category),
            (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 6e7]) AS x
    FROM ({CATEGORIZED_SESSION_EVENTS_SQL}) GROUP BY device_id, session_id""")


def session_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their number of page views."""
    return pacing.size_distribution(QueryContext(spark, data_dir).sessions)


SESSION_SIZES_SQL = f"SELECT event_count, count(*) AS session_count FROM ({SESSION_BOUNDS_SQL}) GROUP BY event_count"


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of session durations in 40 equal-width bins, capping durations at four hours."""
    return pacing.duration_histogram(QueryContext(spark, data_dir).sessions)


DURATION_HISTOGRAM_SQL = HISTOGRAM_SQL.format(
    values=f"SELECT least(seconds / 60, 240) AS x FROM ({SESSION_BOUNDS_SQL})",
    bins=40,
    counts="count(x) AS session_count",
)


def event_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of gaps between page views in 50 equal-width bins, capping gaps at one hour."""
    return pacing.gap_histogram(QueryContext(spark, data_dir).history)


GAP_HISTOGRAM_SQL = HISTOGRAM_SQL.format(
    values=f"SELECT least(gap_seconds, 3600) AS x FROM ({EVENT_GAPS_SQL}) WHERE gap_seconds IS NOT NULL",
    bins=50,
    counts="count(x) AS gap_count",
)


def largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's 20 longest gaps between page views, which may indicate missing data."""
    return pacing.largest_gaps(QueryContext(spark, data_dir).history)


LARGEST_GAPS_SQL = f"""
SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY gap_seconds DESC, event_time, event_id)::INT AS gap_rank,
    event_id, event_time, domain, gap_seconds
FROM ({EVENT_GAPS_SQL}) WHERE gap_seconds IS NOT NULL QUALIFY gap_rank <= 20
"""
