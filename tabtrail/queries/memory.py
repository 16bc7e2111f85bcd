"""Queries on memory usage during browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.queries.activity import UTC_EVENT_TIME_SQL
from tabtrail.queries.distributions import DESCRIBE_SQL, HISTOGRAM_SQL
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import (
    ALIGNED_EVENTS_SQL,
    CATEGORIZED_EVENTS_SQL,
    EVENT_GAPS_SQL,
)
from tabtrail.reports import memory, sketches


def suspicious_ram_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List page views with out-of-range or inconsistent memory readings."""
    return memory.suspicious_readings(QueryContext(spark, data_dir).aligned)


SUSPICIOUS_READINGS_SQL = f"""
SELECT event_id, device_id, event_time, usage_percent, total_mb - used_mb - available_mb AS memory_difference_mb,
    usage_percent < 0 OR usage_percent > 100 AS is_out_of_range, abs(memory_difference_mb) > 100 AS is_unbalanced
FROM ({ALIGNED_EVENTS_SQL}) WHERE is_out_of_range OR is_unbalanced
"""


def ram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and peak memory usage per browsing category."""
    ctx = QueryContext(spark, data_dir)
    return memory.usage_by_category(ctx.categorizer.categorize(ctx.aligned))


USAGE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS event_count, avg(usage_percent) AS avg_usage_percent,
    median(usage_percent) AS median_usage_percent, max(usage_percent) AS max_usage_percent,
    avg(used_mb) AS mean_used_mb, max(used_mb) AS peak_used_mb
FROM ({ALIGNED_EVENTS_SQL}) JOIN ({CATEGORIZED_EVENTS_SQL}) USING (event_id) GROUP BY category
"""


def ram_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate memory usage during browsing by hour of day."""
    return memory.usage_by_hour(QueryContext(spark, data_dir).aligned)


USAGE_BY_HOUR_SQL = f"""
SELECT hour, count(event_id) AS event_count, avg(usage_percent) AS avg_usage_percent,
    median(usage_percent) AS median_usage_percent, min(usage_percent) AS min_usage_percent,
    max(usage_percent) AS max_usage_percent
FROM range(24) hours(hour) LEFT JOIN ({ALIGNED_EVENTS_SQL}) ON hour = hour({UTC_EVENT_TIME_SQL}) GROUP BY hour
"""


def device_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views and memory usage by device and hour of day, omitting inactive hours."""
    return memory.hourly_load(QueryContext(spark, data_dir).aligned)


HOURLY_LOAD_SQL = f"""
SELECT device_id, hour({UTC_EVENT_TIME_SQL}) AS hour, count(*) AS event_count,
    avg(usage_percent) AS avg_usage_percent, max(usage_percent) AS max_usage_percent
FROM ({ALIGNED_EVENTS_SQL}) GROUP BY ALL
"""


def activity_ram_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate page view count with mean memory usage by hour of day, per device."""
    return memory.activity_correlation(QueryContext(spark, data_dir).aligned)


ACTIVITY_CORRELATION_SQL = f"""
SELECT device_id, count(avg_usage_percent) AS hour_count,
    CASE WHEN regr_sxx(event_count, avg_usage_percent) > 1e-20 AND regr_syy(event_count, avg_usage_percent) > 0
         THEN corr(event_count, avg_usage_percent) END AS correlation
FROM ({HOURLY_LOAD_SQL}) GROUP BY device_id
"""


def fleet_activity_ram_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate page view count with mean memory usage by hour of day, across all devices."""
    return memory.activity_correlation(QueryContext(spark, data_dir).aligned, keys=())


FLEET_CORRELATION_SQL = f"""
SELECT count(*) AS hour_count,
    CASE WHEN regr_sxx(views, pressure) > 1e-20 AND regr_syy(views, pressure) > 0 THEN corr(views, pressure) END
        AS correlation
FROM (
    SELECT count(*) AS views, avg(usage_percent) AS pressure FROM ({ALIGNED_EVENTS_SQL})
    GROUP BY hour({UTC_EVENT_TIME_SQL}) HAVING pressure IS NOT NULL
)
"""


def event_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the memory metrics and time gaps of all page views."""
    return memory.describe_events(QueryContext(spark, data_dir).aligned)


EVENT_STATISTICS_SQL = DESCRIBE_SQL.format(values=f"""
    SELECT unnest(['used_mb', 'available_mb', 'usage_percent', 'memory_difference_mb', 'time_gap_seconds']) AS measure,
        unnest([used_mb, available_mb, usage_percent, total_mb - used_mb - available_mb, gap_seconds]) AS x
    FROM ({ALIGNED_EVENTS_SQL}) JOIN ({EVENT_GAPS_SQL}) USING (event_id)""")


def ram_usage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of memory usage during browsing with 30 equal-width bins."""
    return memory.usage_histogram(QueryContext(spark, data_dir).aligned)


USAGE_HISTOGRAM_SQL = HISTOGRAM_SQL.format(
    values=f"SELECT usage_percent AS x FROM ({ALIGNED_EVENTS_SQL})",
    bins=30,
    counts="count(x) AS event_count",
)


def ram_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List page views whose memory usage is an outlier under the 1.5 * IQR rule."""
    return memory.usage_outliers(QueryContext(spark, data_dir).aligned)


USAGE_OUTLIERS_SQL = f"""
SELECT event_id, device_id, event_time, usage_percent, if(usage_percent < q1, 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(usage_percent, 0.25) OVER () AS q1, quantile_cont(usage_percent, 0.75) OVER () AS q3
    FROM ({ALIGNED_EVENTS_SQL})
) WHERE usage_percent NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def ram_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of memory usage per device: quartiles, whiskers and outlier count."""
    return memory.usage_box_stats(QueryContext(spark, data_dir).aligned)


USAGE_BOX_STATS_SQL = f"""
SELECT device_id, count(*) AS value_count, q1, median(usage_percent) AS median_value, q3,
    min(usage_percent) FILTER (is_inside) AS lower_whisker, max(usage_percent) FILTER (is_inside) AS upper_whisker,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM (
    SELECT *, quantile_cont(usage_percent, 0.25) OVER (PARTITION BY device_id) AS q1,
        quantile_cont(usage_percent, 0.75) OVER (PARTITION BY device_id) AS q3,
        usage_percent BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM ({ALIGNED_EVENTS_SQL}) WHERE usage_percent IS NOT NULL
) GROUP BY device_id, q1, q3
"""


def ram_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's time series of used memory for each device's first 1,000 page views."""
    return memory.memory_curve(QueryContext(spark, data_dir).aligned)


MEMORY_CURVE_SQL = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY event_time, event_id)::INT AS point_number,
    event_id, event_time, used_mb
FROM ({ALIGNED_EVENTS_SQL}) QUALIFY point_number <= 1000
"""


def approx_ram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and upper-tail quantiles of memory usage per device over all samples."""
    return sketches.usage_quantiles(QueryContext(spark, data_dir).samples)
