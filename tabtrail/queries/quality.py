"""Data quality queries that validate the feeds, site list and features before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.operators.features import NUMERIC_FEATURES
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.ingestion import PADDING_SQL
from tabtrail.queries.preparation import (
    ALIGNED_EVENTS_SQL,
    SESSION_FEATURES_SQL,
    SITE_MATCHES_SQL,
)
from tabtrail.reports import quality


def feed_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each device's history and memory samples have overlapping time ranges."""
    ctx = QueryContext(spark, data_dir)
    return quality.feed_overlap(ctx.history, ctx.samples)


FEED_OVERLAP_SQL = """
SELECT *, history_start IS NOT NULL AND ram_start IS NOT NULL
        AND greatest(history_start, ram_start) <= least(history_end, ram_end) AS has_overlap,
    if(has_overlap, greatest(history_start, ram_start), NULL) AS overlap_start,
    if(has_overlap, least(history_end, ram_end), NULL) AS overlap_end
FROM (
    SELECT device_id, min(event_time) AS history_start, max(event_time) AS history_end FROM browser_history GROUP BY 1
) FULL JOIN (
    SELECT device_id, min(sample_time) AS ram_start, max(sample_time) AS ram_end FROM ram_usage GROUP BY 1
) USING (device_id)
"""


def ram_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each device's page views matched to a memory sample, to detect logger outages."""
    return quality.match_rate(QueryContext(spark, data_dir).aligned)


MATCH_RATE_SQL = f"""
SELECT device_id, count(*) AS event_count, count(total_mb) AS matched_events,
    event_count - matched_events AS unmatched_events, matched_events / event_count AS match_rate
FROM ({ALIGNED_EVENTS_SQL}) GROUP BY device_id
"""


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site list coverage of each device's page views, by exact or parent domain match."""
    ctx = QueryContext(spark, data_dir)
    return quality.mapping_coverage(ctx.history, ctx.categorizer)


MAPPING_COVERAGE_SQL = f"""
SELECT device_id, count(*) AS total_events,
    count(*) FILTER (dropped = 0) AS exact_matches, count(*) FILTER (dropped > 0) AS parent_matches,
    count(*) FILTER (category <> 'Uncategorized') AS mapped_events, total_events - mapped_events AS unmapped_events,
    100 * mapped_events / total_events AS coverage_percent
FROM ({SITE_MATCHES_SQL}) GROUP BY device_id
"""


def unmapped_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visited domains missing from the site list, with their traffic, so the maintainer can add them."""
    ctx = QueryContext(spark, data_dir)
    return quality.unmapped_domains(ctx.history, ctx.categorizer)


UNMAPPED_DOMAINS_SQL = f"""
SELECT site AS domain, count(*) AS event_count, count(DISTINCT device_id) AS device_count, max(event_time) AS last_seen
FROM ({SITE_MATCHES_SQL}) WHERE dropped IS NULL AND site IS NOT NULL GROUP BY site
"""


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, missing and blank values in each device's history."""
    return quality.history_quality(QueryContext(spark, data_dir).history)


HISTORY_QUALITY_SQL = f"""
SELECT device_id, count(*) AS event_count,
    count(*) - count(DISTINCT (event_time, url)) AS duplicate_events,
    count(*) - count(DISTINCT (event_time, url, title, domain, visit_count)) AS duplicate_rows,
    count(*) - count(url) AS missing_urls, count(*) - count(title) AS missing_titles,
    count(*) - count(domain) AS missing_domains,
    count(*) FILTER (regexp_replace(url, {PADDING_SQL}, '') = '') AS blank_urls
FROM browser_history GROUP BY device_id
"""


def feature_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit session features for null or non-finite values and count the affected sessions and devices."""
    return quality.feature_audit(QueryContext(spark, data_dir).features)


FEATURE_AUDIT_SQL = f"""
WITH cells AS (
    SELECT device_id, unnest({list(NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS x
    FROM ({SESSION_FEATURES_SQL})
)
SELECT feature, count(*) AS session_count, count(*) FILTER (isfinite(x) IS NOT TRUE) AS bad_sessions,
    count(DISTINCT device_id) FILTER (isfinite(x) IS NOT TRUE) AS bad_devices, bad_sessions = 0 AS is_usable
FROM cells GROUP BY feature
"""
