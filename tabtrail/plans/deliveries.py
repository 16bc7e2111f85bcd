"""Scheduler entry points for the incremental jobs. Each call processes one folder of new input tables.

Batch names are derived from the input file listing, so rerunning a job on the same folder is a no-op.
If files have been added since the last run, only their rows cause changes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabtrail.config import RunConfig
from tabtrail.operators.categories import Categorizer
from tabtrail.plans.history_sync import sync_export
from tabtrail.plans.incremental import sync_features
from tabtrail.plans.lake import Lake
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.site_list import site_lookup
from tabtrail.sources.tables import listing_digest

HISTORY_STORE = "history"
FEATURE_STORE = "features"


def _batch_name(inputs: Inputs, *tables: str) -> str:
    return " ".join(
        f"{path} {listing_digest(inputs.spark, path)}"
        for path in map(inputs.path, tables)
    )


def deliver_exports(spark: SparkSession, config: RunConfig, folder: str) -> bool:
    """Merge the browser exports in a folder into the live history."""
    inputs = Inputs(spark, folder)
    store = Lake(spark, config.locations).store(HISTORY_STORE)
    return sync_export(
        store,
        _batch_name(inputs, "history_visits", "history_urls"),
        inputs.visits,
        inputs.urls,
    )


def deliver_feeds(spark: SparkSession, config: RunConfig, folder: str) -> bool:
    """Apply the page views and memory samples in a folder to the live session features."""
    inputs = Inputs(spark, folder)
    store = Lake(spark, config.locations).store(FEATURE_STORE)
    categorizer = Categorizer(site_lookup(Inputs(spark, config.input_dir).site_list))
    thresholds = config.settings.tolerance_seconds, config.settings.inactivity_minutes
    batch_name = _batch_name(inputs, "browser_history", "ram_usage")
    return sync_features(
        store, batch_name, inputs.history, inputs.samples, categorizer, *thresholds
    )
