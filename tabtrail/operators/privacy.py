"""Redact browsing history for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabtrail.functions.urls import has_query, path_token, url_origin
from tabtrail.operators.validation import require_columns


def scrub_history(history: DataFrame, secret: str = "") -> DataFrame:
    """Keep each page view's time and origin, drop the URL's user info, query and fragment, and mask its path."""
    passthrough_columns = ["event_id", "device_id", "event_time"]
    require_columns(history, [*passthrough_columns, "url"], "the history")
    return history.select(
        *passthrough_columns,
        url_origin("url").alias("origin"),
        path_token("url", secret).alias("path_token"),
        has_query("url").alias("was_cut"),
    )
