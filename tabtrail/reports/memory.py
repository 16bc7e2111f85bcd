"""Memory usage reports. Every function takes page views aligned with their nearest memory sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tabtrail.functions.times import utc_hour
from tabtrail.operators import quantiles
from tabtrail.operators.sessions import sessionize
from tabtrail.operators.tallies import histogram, fill_missing_range
from tabtrail.operators.timeline import DEVICE_KEY, with_row_index
from tabtrail.reports.activity import HOURS_PER_DAY

MEMORY_DIFFERENCE = "total_mb - used_mb - available_mb"
BALANCE_TOLERANCE_MB = 100

# Floating-point error can make means of equal readings differ; treat a relative range this small as zero.
_FLOAT_TOLERANCE = 1e-12


def suspicious_readings(
    aligned_events: DataFrame, tolerance_mb: float = BALANCE_TOLERANCE_MB
) -> DataFrame:
    """Return page views where usage is outside 0-100% or used + available is not within tolerance of total memory."""
    return aligned_events.selectExpr(
        "event_id",
        "device_id",
        "event_time",
        "usage_percent",
        f"{MEMORY_DIFFERENCE} AS memory_difference_mb",
        "usage_percent NOT BETWEEN 0 AND 100 AS is_out_of_range",
        f"abs({MEMORY_DIFFERENCE}) > {float(tolerance_mb)!r}D AS is_unbalanced",
    ).filter("is_out_of_range OR is_unbalanced")


def usage_by_category(categorized_events: DataFrame) -> DataFrame:
    """Compute mean, median and peak memory usage per category."""
    used_mb_aggs = {
        "used_sum": F.sum("used_mb"),
        "used_count": count("used_mb"),
        "used_peak": F.max("used_mb"),
    }
    return (
        quantiles.rank_distinct_values(
            categorized_events, ["category"], "usage_percent", **used_mb_aggs
        )
        .groupBy("category")
        .agg(
            F.sum("copies").alias("event_count"),
            quantiles.mean().alias("avg_usage_percent"),
            quantiles.quantile(0.5).alias("median_usage_percent"),
            F.max("value").alias("max_usage_percent"),
            expr("try_divide(sum(used_sum), sum(used_count)) AS mean_used_mb"),
            F.max("used_peak").alias("peak_used_mb"),
        )
    )


def usage_by_hour(aligned_events: DataFrame) -> DataFrame:
    """Compute memory usage statistics for each of the 24 hours of the day."""
    hourly_stats = (
        quantiles.rank_distinct_values(
            aligned_events.withColumn("hour", utc_hour("event_time")),
            ["hour"],
            "usage_percent",
        )
        .groupBy("hour")
        .agg(
            F.sum("copies").alias("event_count"),
            quantiles.mean().alias("avg_usage_percent"),
            quantiles.quantile(0.5).alias("median_usage_percent"),
            F.min("value").alias("min_usage_percent"),
            F.max("value").alias("max_usage_percent"),
        )
    )
    return fill_missing_range(hourly_stats, "hour", HOURS_PER_DAY, ["event_count"])


def hourly_load(
    aligned_events: DataFrame, keys: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Compute page view count and mean and peak memory usage by ``keys`` and hour of day, omitting empty hours."""
    return aligned_events.groupBy(*keys, utc_hour("event_time").alias("hour")).agg(
        count("*").alias("event_count"),
        avg("usage_percent").alias("avg_usage_percent"),
        F.max("usage_percent").alias("max_usage_percent"),
    )


def activity_correlation(
    aligned_events: DataFrame, keys: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Compute the Pearson correlation between hourly page view counts and mean memory usage.

    Groups by device by default; pass empty ``keys`` to aggregate across all devices.
    The correlation is null if either series is constant.
    """
    hourly_stats = hourly_load(aligned_events, keys).selectExpr(
        *keys,
        "if(avg_usage_percent IS NULL, NULL, event_count) AS views",
        "avg_usage_percent AS usage",
    )
    has_variance_sql = f"max(views) > min(views) AND max(usage) - min(usage) > {_FLOAT_TOLERANCE} * max(abs(usage))"
    pearson_sql = (
        "try_divide(covar_pop(views, usage), stddev_pop(views) * stddev_pop(usage))"
    )
    return hourly_stats.groupBy(*keys).agg(
        count("usage").alias("hour_count"),
        expr(
            f"if({has_variance_sql}, greatest(-1D, least(1D, {pearson_sql})), NULL) AS correlation"
        ),
    )


def describe_events(aligned_events: DataFrame) -> DataFrame:
    """Compute exact summary statistics for memory readings and the time since the device's previous page view."""
    measures = {name: name for name in ("used_mb", "available_mb", "usage_percent")}
    derived_measures = {
        "memory_difference_mb": MEMORY_DIFFERENCE,
        "time_gap_seconds": "gap_seconds",
    }
    return quantiles.describe(sessionize(aligned_events), measures | derived_measures)


def usage_histogram(aligned_events: DataFrame, bins: int = 30) -> DataFrame:
    """Build a histogram of memory usage percentages."""
    return histogram(aligned_events, col("usage_percent"), bins, event_count=count("*"))


def usage_outliers(aligned_events: DataFrame) -> DataFrame:
    """Return page views whose memory usage is an outlier across all devices, using the IQR rule."""
    readings = aligned_events.select(
        "event_id", "device_id", "event_time", "usage_percent"
    )
    return quantiles.iqr_outliers(readings, "usage_percent")


def usage_box_stats(aligned_events: DataFrame) -> DataFrame:
    """Compute box plot statistics for memory usage per device."""
    return quantiles.box_stats(aligned_events, DEVICE_KEY, "usage_percent")


def memory_curve(aligned_events: DataFrame, max_points: int = 1_000) -> DataFrame:
    """Return used memory for each device's first ``max_points`` page views."""
    first_events = with_row_index(
        aligned_events, DEVICE_KEY, "event_time", "event_id", "position"
    ).filter(f"position < {max_points}")
    return first_events.selectExpr(
        "device_id",
        "int(position + 1) AS point_number",
        "event_id",
        "event_time",
        "used_mb",
    )
