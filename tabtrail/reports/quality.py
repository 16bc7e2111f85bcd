"""Data-quality reports on the source feeds, the domain-to-category mapping and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from tabtrail.functions.text import is_blank
from tabtrail.functions.vectors import is_finite
from tabtrail.operators.categories import Categorizer, coverage_metrics
from tabtrail.operators.features import NUMERIC_FEATURES
from tabtrail.operators.tallies import fill_missing_labels
from tabtrail.sources.memory_log import parse_lines


def memory_log_quality(lines: DataFrame) -> DataFrame:
    """Count valid log lines and those with an unparseable timestamp or number, per device."""
    return (
        parse_lines(lines)
        .groupBy("device_id")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(NOT has_valid_time) AS invalid_times"),
            expr("count_if(NOT has_valid_numbers) AS invalid_numbers"),
            count_if("is_valid").alias("valid_lines"),
        )
        .selectExpr("*", "valid_lines = line_count AS passes_strict")
    )


def feed_overlap(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the time range of each feed and their overlap, for every device in either feed."""
    history_ranges = history.groupBy("device_id").agg(
        F.min("event_time").alias("history_start"),
        F.max("event_time").alias("history_end"),
    )
    sample_ranges = samples.groupBy("device_id").agg(
        F.min("sample_time").alias("ram_start"), F.max("sample_time").alias("ram_end")
    )
    return (
        history_ranges.join(sample_ranges, "device_id", "full")
        .selectExpr(
            "*",
            "coalesce(history_start <= ram_end AND ram_start <= history_end, false) AS has_overlap",
        )
        .selectExpr(
            "*",
            "if(has_overlap, greatest(history_start, ram_start), NULL) AS overlap_start",
            "if(has_overlap, least(history_end, ram_end), NULL) AS overlap_end",
        )
    )


def match_rate(aligned_events: DataFrame) -> DataFrame:
    """Compute the count and fraction of page views matched to a memory sample, per device."""
    return (
        aligned_events.groupBy("device_id")
        .agg(
            count("*").alias("event_count"),
            count("usage_percent").alias("matched_events"),
        )
        .selectExpr(
            "*",
            "event_count - matched_events AS unmatched_events",
            "matched_events / event_count AS match_rate",
        )
    )


def mapping_coverage(history: DataFrame, categorizer: Categorizer) -> DataFrame:
    """Compute category mapping coverage per device, including exact and parent-domain matches."""
    return categorizer.match(history).groupBy("device_id").agg(*coverage_metrics())


def unmapped_domains(history: DataFrame, categorizer: Categorizer) -> DataFrame:
    """Return visited domains with no match in the category mapping, with their traffic statistics."""
    return (
        categorizer.match(history)
        .filter("match_kind IS NULL AND site IS NOT NULL")
        .groupBy(col("site").alias("domain"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("device_id").alias("device_count"),
            F.max("event_time").alias("last_seen"),
        )
    )


def history_quality(history: DataFrame) -> DataFrame:
    """Count duplicate page views (same timestamp and URL), exact duplicate rows, nulls and blank URLs per device."""
    checks = {f"missing_{name}s": isnull(name) for name in ("url", "title", "domain")}
    checks["blank_urls"] = is_blank("url")
    page_view_key = ["device_id", "event_time", "url"]
    return (
        history.groupBy(*page_view_key, "title", "domain", "visit_count")
        .agg(count("*").alias("copies"))
        .groupBy(*page_view_key)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            *(
                F.sum(when(is_invalid, col("copies")).otherwise(0)).alias(name)
                for name, is_invalid in checks.items()
            ),
        )
        .groupBy("device_id")
        .agg(
            F.sum("copies").alias("event_count"),
            expr("sum(copies - 1) AS duplicate_events"),
            expr("sum(copies - variants) AS duplicate_rows"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )


def feature_audit(features: DataFrame) -> DataFrame:
    """Count the sessions and devices with null, NaN or infinite values for each numeric feature."""
    per_device = features.groupBy("device_id").agg(
        count("*").alias("sessions"),
        *(
            expr(f"count_if(NOT {is_finite(name)}) AS {name}")
            for name in NUMERIC_FEATURES
        ),
    )
    per_feature = (
        per_device.unpivot("sessions", list(NUMERIC_FEATURES), "feature", "bad")
        .groupBy("feature")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("bad").alias("bad_sessions"),
            expr("count_if(bad > 0) AS bad_devices"),
        )
    )
    audit = fill_missing_labels(
        per_feature, "feature", NUMERIC_FEATURES, per_feature.columns[1:]
    )
    return audit.selectExpr("*", "bad_sessions = 0 AS is_usable")
