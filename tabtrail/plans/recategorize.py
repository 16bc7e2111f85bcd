"""Recategorize stored events after the site list changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabtrail.operators.categories import Categorizer
from tabtrail.sources import schemas
from tabtrail.sources.store import Batch, Store, Table

EVENTS = Table(
    "categorized", schemas.CATEGORIZED_EVENTS, key=("event_id",), bucket="event_id"
)
CHANGES = Table("category_changes", schemas.CATEGORY_CHANGES, bucket="change")


def add_events(
    store: Store, batch_name: str, events: DataFrame, lookup: DataFrame
) -> bool:
    """Categorize events with the current lookup and write them to the store."""
    return store.apply(
        batch_name,
        lambda batch: batch.write(EVENTS, Categorizer(lookup).categorize(events)),
    )


def apply_lookup(store: Store, change_name: str, lookup: DataFrame) -> DataFrame:
    """Update and return only the stored events whose category changes under the new lookup.

    The change log is committed with the update, so replays are idempotent and return the same changes.
    """

    def merge_changes(batch: Batch) -> None:
        stored = batch.read(EVENTS).withColumnRenamed("category", "old_category")
        changed_events = (
            Categorizer(lookup).categorize(stored).filter("category <> old_category")
        )
        change_log = changed_events.withColumns(
            {"change": lit(change_name), "new_category": col("category")}
        )
        batch.write(
            EVENTS,
            batch.write(CHANGES, change_log).rows.withColumnRenamed(
                "new_category", "category"
            ),
        )

    store.apply(change_name, merge_changes)
    return store.read(CHANGES).filter(col("change") == change_name).drop("change")
