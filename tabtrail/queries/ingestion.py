"""Queries on the raw inputs: browser exports, memory logs and the site list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.operators.privacy import scrub_history
from tabtrail.plans.ingest import ingest_history, ingest_uploads
from tabtrail.plans.lake import SHAREABLE_HISTORY, Lake
from tabtrail.reports.quality import memory_log_quality
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.memory_log import (
    MALFORMED_LINE,
    parse_lines,
    get_quarantined_lines,
)
from tabtrail.sources.site_list import repeated_domains


def history_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest browser exports into the raw history table: one row per visit, with its UTC timestamp and domain."""
    return ingest_history(Lake.scratch(spark), Inputs(spark, data_dir).exported_history)


COLLECTED_HISTORY_SQL = """
WITH visits AS (
    SELECT *, visit_time::HUGEINT - 11644473600000000 AS micros FROM history_visits
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY synced_at DESC) = 1
), urls AS (
    SELECT *, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS host FROM history_urls
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY synced_at DESC) = 1
)
SELECT visit_id, device_id, make_timestamp(micros::BIGINT) AT TIME ZONE 'UTC' AS event_time, url, title,
    CASE WHEN host <> '' AND contains(host, '[') = contains(host, ']') THEN host END AS domain, visit_count
FROM visits JOIN urls USING (url_id)
WHERE url IS NOT NULL AND micros >= 0 AND micros < epoch_us(TIMESTAMP '2262-01-01')
"""


def browser_database_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest SQLite uploads into the raw history table, merging them per device and quarantining invalid files."""
    return ingest_uploads(Lake.scratch(spark), Inputs(spark, data_dir).uploads)


def ram_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable log lines per device to detect broken loggers before loading."""
    return memory_log_quality(Inputs(spark, data_dir).memory_log())


PARSED_LOG_SQL = r"""
WITH trimmed AS (
    SELECT *, list_transform([sample_time, total_mb, used_mb, available_mb, usage_percent],
        lambda field: regexp_replace(field, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS fields
    FROM ram_log
), parts AS (
    SELECT *,
        regexp_extract(fields[1],
            '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$', ['day', 'clock', 'sign', 'hours', 'minutes']) AS part,
        list_transform(fields[2:], lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM trimmed
), parsed AS (
    SELECT *, CASE WHEN NOT contains(part.day, '0000') AND part.hours || part.minutes <= '1800' THEN
        try_strptime(part.day, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE + try_cast(part.clock AS TIME)
        - to_minutes(coalesce(
            if(part.sign = '-', -1, 1) * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0))
        END AT TIME ZONE 'UTC' AS instant
    FROM parts
)
SELECT * EXCLUDE (fields, part), instant IS NOT NULL AS has_valid_time, list_count(numbers) = 4 AS has_valid_numbers
FROM parsed
"""

READINGS_SQL = f"""
SELECT line_id, device_id, instant AS sample_time, numbers[1] AS total_mb, numbers[2] AS used_mb,
    numbers[3] AS available_mb, numbers[4] AS usage_percent
FROM ({PARSED_LOG_SQL}) WHERE has_valid_time AND has_valid_numbers
"""

LOG_QUALITY_SQL = f"""
SELECT device_id, count(*) AS line_count,
    count(*) FILTER (NOT has_valid_time) AS invalid_times,
    count(*) FILTER (NOT has_valid_numbers) AS invalid_numbers,
    count(*) FILTER (has_valid_time AND has_valid_numbers) AS valid_lines,
    bool_and(has_valid_time AND has_valid_numbers) AS passes_strict
FROM ({PARSED_LOG_SQL}) GROUP BY device_id
"""


def ram_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log lines quarantined during a load, with their raw text and validation flags."""
    return get_quarantined_lines(
        parse_lines(Inputs(spark, data_dir).memory_log())
    ).drop(MALFORMED_LINE)


QUARANTINED_LINES_SQL = f"""
SELECT * EXCLUDE (instant, numbers) FROM ({PARSED_LOG_SQL}) WHERE NOT (has_valid_time AND has_valid_numbers)
"""


def domain_map_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate domains in the site list, which cause a strict load to fail."""
    return repeated_domains(Inputs(spark, data_dir).site_list)


PADDING_SQL = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"

NORMALIZED_DOMAIN_SQL = rf"""
nullif(regexp_replace(regexp_replace(rtrim(regexp_replace(
    lower(regexp_replace(domain, {PADDING_SQL}, '', 'g')), '^https?://', ''), '/'), ':[0-9]+$', ''), '^www\.', ''), '')
"""

SITE_ENTRIES_SQL = f"""
SELECT * FROM (
    SELECT {NORMALIZED_DOMAIN_SQL} AS domain, regexp_replace(category, {PADDING_SQL}, '', 'g') AS category
    FROM domain_category_map
) WHERE domain IS NOT NULL AND category <> ''
"""

SITE_LOOKUP_SQL = f"""
SELECT domain, min(category) AS category FROM ({SITE_ENTRIES_SQL}) AS entries
GROUP BY domain HAVING count(DISTINCT entries.category) = 1
"""

REPEATED_DOMAINS_SQL = f"""
SELECT domain, count(*) AS row_count, count(DISTINCT category) AS category_count, category_count > 1 AS is_conflict
FROM ({SITE_ENTRIES_SQL}) GROUP BY domain HAVING count(*) > 1
"""


def url_privacy_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a shareable history with query strings and user info removed and URL paths hashed."""
    return Lake.scratch(spark).write(
        SHAREABLE_HISTORY, scrub_history(Inputs(spark, data_dir).history)
    )


SHAREABLE_HISTORY_SQL = """
WITH cut AS (
    SELECT *, regexp_extract(split_part(split_part(url, '?', 1), '#', 1),
        '(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/]*@)?([^/]*))?(.*)$', ['scheme', 'host', 'path']) AS part
    FROM browser_history
)
SELECT event_id, device_id, event_time, nullif(part.scheme || part.host, '') AS origin,
    CASE WHEN part.path NOT IN ('', '/') THEN sha256(part.path) END AS path_token,
    contains(url, '?') OR contains(url, '#') AS was_cut
FROM cut
"""
