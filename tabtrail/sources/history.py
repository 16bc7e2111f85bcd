"""Build page views from the exported ``visits`` and ``urls`` tables of browser databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabtrail.functions.times import from_browser_time
from tabtrail.functions.urls import url_domain
from tabtrail.operators.skew import join_lookup
from tabtrail.operators.validation import require_columns
from tabtrail.operators.versions import get_latest_rows
from tabtrail.sources.schemas import COLLECTED_HISTORY, HISTORY_URLS, HISTORY_VISITS

# Timestamps outside this range come from unset or faulty clocks.
_VALID_TIME_PREDICATE = "event_time >= TIMESTAMP '1970-01-01 00:00:00Z' AND event_time < TIMESTAMP '2262-01-01 00:00:00Z'"


def normalize_visits(visits: DataFrame) -> DataFrame:
    """Add a UTC timestamp and domain to visits joined to their URL; drop rows with a null URL or invalid timestamp."""
    return (
        visits.withColumns(
            {
                "event_time": from_browser_time(col("visit_time")),
                "domain": url_domain("url"),
            }
        )
        .filter(f"url IS NOT NULL AND {_VALID_TIME_PREDICATE}")
        .select(*COLLECTED_HISTORY.names)
    )


def collect_history(visits: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one row per visit with a URL and a valid timestamp, using the latest export of each visit and URL."""
    require_columns(visits, HISTORY_VISITS.names, "the visits export")
    require_columns(urls, HISTORY_URLS.names, "the urls export")
    latest_visits = get_latest_rows(
        visits.select(*HISTORY_VISITS.names), ["visit_id"], ["synced_at"]
    )
    latest_urls = get_latest_rows(
        urls.select(*HISTORY_URLS.names), ["url_id"], ["synced_at"]
    ).drop("synced_at")
    return normalize_visits(join_lookup(latest_visits, latest_urls, ["url_id"]))
