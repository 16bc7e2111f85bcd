"""Incrementally merge new browser database exports into the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabtrail.operators.versions import get_latest_rows
from tabtrail.sources import schemas
from tabtrail.sources.history import collect_history
from tabtrail.sources.scratch import materialize
from tabtrail.sources.store import Batch, Store, Table

# Row versions from every export are retained to handle late-arriving URLs and out-of-order exports.
VISITS = Table("visits", schemas.HISTORY_VISITS, bucket="visit_id")
URLS = Table("urls", schemas.HISTORY_URLS, bucket="url_id")
VISITS_BY_URL = Table("visits_by_url", schemas.VISITS_BY_URL, bucket="url_id")
HISTORY = Table(
    "history", schemas.COLLECTED_HISTORY, key=("visit_id",), bucket="visit_id"
)


def sync_export(
    store: Store, export_name: str, visits: DataFrame, urls: DataFrame
) -> bool:
    """Idempotently merge one export into the stored history. Return whether it was applied.

    Only visits whose ID or URL appears in the export are recomputed and upserted. Any of these that no longer
    have a URL or a timestamp are deleted from the history.
    """

    def merge(batch: Batch) -> None:
        new_visits = batch.write(
            VISITS, get_latest_rows(visits, ["visit_id"], ["synced_at"])
        ).rows
        new_url_ids = batch.write(
            URLS, get_latest_rows(urls, ["url_id"], ["synced_at"])
        ).rows.select("url_id")
        affected_ids = new_visits.select("visit_id").union(
            batch.read(VISITS_BY_URL, matching=new_url_ids).select("visit_id")
        )
        batch.write(VISITS_BY_URL, new_visits)
        affected_visits = materialize(batch.read(VISITS, matching=affected_ids))
        upserts = materialize(
            collect_history(
                affected_visits,
                batch.read(URLS, matching=affected_visits.select("url_id")),
            )
        )
        invalid_ids = affected_visits.select("visit_id").join(
            upserts, "visit_id", "left_anti"
        )
        batch.write(HISTORY, upserts, deleted=batch.read(HISTORY, matching=invalid_ids))

    return store.apply(export_name, merge)
