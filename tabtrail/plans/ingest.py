"""Ingest exports, logs and the site list into typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from tabtrail.errors import DataValidationError
from tabtrail.operators.validation import require_non_empty
from tabtrail.plans.lake import (
    HISTORY,
    RAM_QUARANTINE,
    RAM_USAGE,
    REPEATED_DOMAINS,
    SITE_LOOKUP,
    UPLOAD_QUARANTINE,
    Lake,
)
from tabtrail.sources.browser_database import (
    get_rejected_uploads,
    unpack_uploads,
    extract_uploaded_history,
)
from tabtrail.sources.memory_log import (
    parse_lines,
    get_quarantined_lines,
    get_valid_readings,
)
from tabtrail.sources.scratch import materialize, session_setting
from tabtrail.sources.site_list import repeated_domains, site_lookup

# A task that writes to fewer partitions than this keeps a file open for each, instead of sorting its rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def ingest_history(lake: Lake, visits: DataFrame) -> DataFrame:
    """Write visits from browser exports in time order. Empty exports produce an empty table."""
    return lake.write(HISTORY, visits.orderBy("event_time", "visit_id"))


def ingest_uploads(lake: Lake, uploads: DataFrame) -> DataFrame:
    """Write visits from uploaded database files in time order, and quarantine unreadable uploads."""
    unpacked = materialize(unpack_uploads(uploads))
    quarantined = lake.write(UPLOAD_QUARANTINE, get_rejected_uploads(unpacked))
    history = ingest_history(lake, extract_uploaded_history(unpacked))
    lake.record("uploads", {}, unreadable_uploads=quarantined.count())
    return history


def ingest_memory_log(lake: Lake, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Write valid lines as readings in time order. Quarantine invalid lines, or raise on them if ``strict``."""
    observation = Observation()
    counts = count("*").alias("lines"), expr("count_if(NOT is_valid) AS invalid_lines")
    # Partition by is_valid so that the readings and quarantine writes each scan only their own partition.
    with session_setting(lake.spark, _OPEN_FILES_SETTING, 3):
        parsed = materialize(
            parse_lines(lines).observe(observation, *counts), partition_by="is_valid"
        )
    if not observation.get["lines"]:
        raise DataValidationError("the memory log is empty")
    if strict and observation.get["invalid_lines"]:
        raise DataValidationError(
            f"the memory log has {observation.get['invalid_lines']} invalid lines"
        )
    lake.write(RAM_QUARANTINE, get_quarantined_lines(parsed))
    readings = lake.write(
        RAM_USAGE, get_valid_readings(parsed).orderBy("sample_time", "line_id")
    )
    lake.record("memory_log", {"strict": strict}, **observation.get)
    return readings


def ingest_site_list(
    lake: Lake, site_list: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the cleaned lookup and a report of duplicate and rejected domains. Raise on duplicates if ``strict``."""
    require_non_empty(site_list, "the site list")
    observation = Observation()
    metrics = (
        "count(*) AS repeated",
        "count_if(is_conflict) AS rejected",
        "min(domain) AS example",
    )
    lake.write(
        REPEATED_DOMAINS,
        repeated_domains(site_list).observe(observation, *map(expr, metrics)),
    )
    duplicate_count, rejected_count, example_domain = (
        observation.get[name] for name in ("repeated", "rejected", "example")
    )
    if strict and duplicate_count:
        raise DataValidationError(
            f"the site list repeats {duplicate_count} domains, such as {example_domain}"
        )
    lookup = lake.write(SITE_LOOKUP, site_lookup(site_list))
    lake.record(
        "site_list",
        {"strict": strict},
        repeated_domains=duplicate_count,
        rejected_domains=rejected_count,
    )
    return lookup


def visits_as_events(history: DataFrame) -> DataFrame:
    """Rename ``visit_id`` to ``event_id`` to match the history feed schema."""
    return history.withColumnRenamed("visit_id", "event_id")


def readings_as_samples(readings: DataFrame) -> DataFrame:
    """Rename ``line_id`` to ``sample_id`` to match the memory feed schema."""
    return readings.withColumnRenamed("line_id", "sample_id")
