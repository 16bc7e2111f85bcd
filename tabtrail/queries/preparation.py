"""Queries for the pipeline stages that transform the input feeds into session features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.operators.features import (
    behavior_features,
    core_features,
    events_from_feeds,
    temporal_features,
)
from tabtrail.operators.sessions import sessionize
from tabtrail.plans.lake import Lake
from tabtrail.plans.preparation import (
    align_stage,
    categorize_stage,
    publish_stage,
    session_stage,
    store_features,
)
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.ingestion import NORMALIZED_DOMAIN_SQL, SITE_LOOKUP_SQL
from tabtrail.sources.schemas import MEMORY_COLUMNS
from tabtrail.sources.site_list import site_lookup

_PAGE_VIEW_COLUMNS = (
    "event_id",
    "device_id",
    "event_time",
    "url",
    "title",
    "domain",
    "visit_count",
)
_SESSION_COLUMNS = ("session_id", "session_event_index", "session_start", "session_end")


def browser_ram_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page view to its device's nearest memory sample within five seconds and write the result."""
    ctx = QueryContext(spark, data_dir)
    aligned = align_stage(Lake.scratch(spark), ctx.history, ctx.samples)
    return aligned.select(*_PAGE_VIEW_COLUMNS, *MEMORY_COLUMNS)


NEAREST_SAMPLE_SQL = """
WITH instants AS (
    SELECT device_id, sample_time, min(sample_id) AS first_id, max(sample_id) AS last_id FROM ram_usage GROUP BY ALL
), flanked AS (
    SELECT e.event_id, earlier.last_id, later.first_id,
        epoch_us(e.event_time) - epoch_us(earlier.sample_time) AS behind,
        epoch_us(later.sample_time) - epoch_us(e.event_time) AS ahead
    FROM browser_history e
    ASOF LEFT JOIN instants earlier ON e.device_id = earlier.device_id AND e.event_time >= earlier.sample_time
    ASOF LEFT JOIN instants later ON e.device_id = later.device_id AND e.event_time < later.sample_time
)
SELECT event_id, CASE WHEN behind <= 5000000 AND (ahead IS NULL OR behind <= ahead) THEN last_id
                      WHEN ahead <= 5000000 THEN first_id END AS sample_id
FROM flanked
"""

ALIGNED_EVENTS_SQL = f"""
SELECT event_id, e.device_id, event_time, url, title, domain, visit_count,
    total_mb, used_mb, available_mb, usage_percent
FROM browser_history e JOIN ({NEAREST_SAMPLE_SQL}) USING (event_id) LEFT JOIN ram_usage USING (sample_id)
"""


def categorize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each page view by its domain or nearest mapped parent domain and write the result."""
    ctx = QueryContext(spark, data_dir)
    categorized = categorize_stage(
        Lake.scratch(spark), ctx.history, site_lookup(ctx.site_list)
    )
    return categorized.select("event_id", "device_id", "domain", "category")


SITE_MATCHES_SQL = f"""
WITH sited AS (SELECT *, {NORMALIZED_DOMAIN_SQL} AS site FROM browser_history),
suffixes AS (
    SELECT site, string_split(site, '.') AS labels, unnest(range(greatest(len(labels) - 1, 1))) AS dropped
    FROM (SELECT DISTINCT site FROM sited)
), resolved AS (
    SELECT site, arg_min(category, dropped) AS listed, min(dropped) AS dropped
    FROM suffixes JOIN ({SITE_LOOKUP_SQL}) ON domain = array_to_string(labels[dropped + 1:], '.') GROUP BY site
)
SELECT sited.*, coalesce(listed, 'Uncategorized') AS category, dropped FROM sited LEFT JOIN resolved USING (site)
"""

CATEGORIZED_EVENTS_SQL = (
    f"SELECT event_id, device_id, domain, category FROM ({SITE_MATCHES_SQL})"
)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views per device, splitting on inactivity gaps over 15 minutes, and write the result."""
    sessionized = session_stage(
        Lake.scratch(spark), QueryContext(spark, data_dir).history
    )
    return sessionized.select("event_id", "device_id", "event_time", *_SESSION_COLUMNS)


EVENT_GAPS_SQL = """
SELECT *, (epoch_us(event_time)
    - lag(epoch_us(event_time)) OVER (PARTITION BY device_id ORDER BY event_time, event_id)) / 1e6 AS gap_seconds
FROM browser_history
"""

EVENTS_IN_SESSIONS_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY device_id, session_id ORDER BY event_time, event_id) - 1 AS session_event_index,
    min(event_time) OVER (PARTITION BY device_id, session_id) AS session_start,
    max(event_time) OVER (PARTITION BY device_id, session_id) AS session_end
FROM (
    SELECT *, count(*) FILTER (gap_seconds IS NULL OR gap_seconds > 900)
        OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS session_id
    FROM ({EVENT_GAPS_SQL})
)
"""

SESSIONIZED_EVENTS_SQL = f"""
SELECT event_id, device_id, event_time, session_id, session_event_index, session_start, session_end
FROM ({EVENTS_IN_SESSIONS_SQL})
"""

SESSION_BOUNDS_SQL = f"""
SELECT device_id, session_id, session_start, session_end, make_timestamp(epoch_us(session_start)) AS utc_start,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds, count(*) AS event_count
FROM ({EVENTS_IN_SESSIONS_SQL}) GROUP BY ALL
"""


def sessionize_single_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a feed with no device key as one global timeline, without moving all rows to a single partition."""
    sessionized = sessionize(QueryContext(spark, data_dir).history, keys=[])
    return sessionized.select(
        "event_id", "event_time", *_SESSION_COLUMNS, "gap_seconds"
    )


SINGLE_TIMELINE_SQL = """
WITH gaps AS (
    SELECT event_id, event_time,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (ORDER BY event_time, event_id)) / 1e6 AS gap_seconds
    FROM browser_history
), numbered AS (
    SELECT *, count(*) FILTER (gap_seconds IS NULL OR gap_seconds > 900)
        OVER (ORDER BY event_time, event_id) AS session_id
    FROM gaps
)
SELECT event_id, event_time, session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) - 1 AS session_event_index,
    min(event_time) OVER (PARTITION BY session_id) AS session_start,
    max(event_time) OVER (PARTITION BY session_id) AS session_end, gap_seconds
FROM numbered
"""


def session_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temporal features per session: start, end, hour, weekday, time of day, duration and midnight crossing."""
    return temporal_features(QueryContext(spark, data_dir).sessions)


TEMPORAL_FEATURES_SQL = f"""
SELECT device_id, session_id, session_start, session_end, hour(utc_start) AS hour,
    isodow(utc_start) - 1 AS day_of_week_num, isodow(utc_start) > 5 AS is_weekend,
    CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
    seconds / 3600 AS session_hour_span,
    utc_start::DATE <> make_timestamp(epoch_us(session_end))::DATE AS crosses_midnight
FROM ({SESSION_BOUNDS_SQL})
"""


def session_core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core features per session: duration, activity counts, dominant category and memory usage."""
    ctx = QueryContext(spark, data_dir)
    return core_features(events_from_feeds(ctx.history, ctx.samples, ctx.categorizer))


CATEGORIZED_SESSION_EVENTS_SQL = f"""
SELECT e.*, category, lag(category) OVER (PARTITION BY e.device_id, session_id ORDER BY session_event_index) AS previous
FROM ({EVENTS_IN_SESSIONS_SQL}) e JOIN ({CATEGORIZED_EVENTS_SQL}) USING (event_id)
"""

DOMINANT_CATEGORIES_SQL = f"""
SELECT device_id, session_id, session_start, category AS dominant_category FROM ({CATEGORIZED_SESSION_EVENTS_SQL})
GROUP BY device_id, session_id, session_start, category
QUALIFY row_number() OVER (PARTITION BY device_id, session_id ORDER BY count(*) DESC, category) = 1
"""

CORE_FEATURES_SQL = f"""
SELECT e.device_id, e.session_id,
    (epoch_us(max(e.event_time)) - epoch_us(min(e.event_time))) // 1000000 AS session_duration_seconds,
    count(*) AS event_count, count(DISTINCT e.domain) AS unique_domains, count(DISTINCT category) AS unique_categories,
    min(dominant_category) AS dominant_category, coalesce(sum(e.visit_count), 0)::BIGINT AS total_visit_count,
    min(used_mb) AS min_used_mb, avg(used_mb) AS avg_used_mb, max(used_mb) AS max_used_mb,
    avg(available_mb) AS avg_available_mb, avg(usage_percent) AS avg_usage_percent,
    max(usage_percent) AS max_usage_percent
FROM ({CATEGORIZED_SESSION_EVENTS_SQL}) e
JOIN ({DOMINANT_CATEGORIES_SQL}) USING (device_id, session_id) JOIN ({ALIGNED_EVENTS_SQL}) USING (event_id)
GROUP BY e.device_id, e.session_id
"""


def session_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavior features per session: repeat visits, event rate, diversity and category switches."""
    return behavior_features(QueryContext(spark, data_dir).sessionized)


BEHAVIOR_FEATURES_SQL = f"""
WITH counted AS (
    SELECT *, if(session_event_index > 0, gap_seconds, NULL) AS gap,
        nullif(count(domain) OVER (PARTITION BY device_id, session_id, domain), 0) AS same_domain,
        count(*) OVER (PARTITION BY device_id, session_id, category) AS same_category,
        count(domain) OVER (PARTITION BY device_id, session_id) AS with_domain,
        count(*) OVER (PARTITION BY device_id, session_id) AS size
    FROM ({CATEGORIZED_SESSION_EVENTS_SQL})
)
SELECT device_id, session_id,
    (count(*) - count(DISTINCT domain) - bool_or(domain IS NULL)::INT) / count(*) AS repeat_visit_ratio,
    max(same_domain) AS max_domain_repeats, max(same_domain) / count(*) AS top_domain_share,
    max(same_category) / count(*) AS top_category_share,
    coalesce(count(*) / (nullif(sum(gap), 0) / 60), 0) AS events_per_minute,
    coalesce(avg(gap), 0) AS avg_gap_seconds, coalesce(median(gap), 0) AS median_gap_seconds,
    coalesce(max(gap), 0) AS max_gap_seconds,
    avg(log2(size / same_category)) AS category_entropy,
    coalesce(avg(log2(with_domain / same_domain)), 0) AS domain_entropy,
    count(DISTINCT domain) / count(*) AS domain_diversity_index,
    count(*) FILTER (category <> previous) AS category_switch_count
FROM counted GROUP BY device_id, session_id
"""


def session_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 32 session features, write them to the silver table and publish the gold copy."""
    lake = Lake.scratch(spark)
    return publish_stage(
        lake, store_features(lake, QueryContext(spark, data_dir).features)
    )


SESSION_FEATURES_SQL = f"""
SELECT * FROM ({TEMPORAL_FEATURES_SQL})
JOIN ({CORE_FEATURES_SQL}) USING (device_id, session_id) JOIN ({BEHAVIOR_FEATURES_SQL}) USING (device_id, session_id)
"""

COMPLETE_SESSIONS_SQL = (
    f"SELECT * FROM ({SESSION_FEATURES_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)
