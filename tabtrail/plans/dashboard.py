"""Headline dashboard metrics, computed from the tables available in the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabtrail.errors import DataValidationError, MissingInputError
from tabtrail.operators.tallies import combine_summaries
from tabtrail.plans.lake import CATEGORIZED, PREDICTIONS, SEGMENTS, Lake
from tabtrail.sources.tables import (
    read_table,
    create_local_dataframe,
    unreadable_as_missing,
)

_log = logging.getLogger("tabtrail")


def _aggregate_dataset(
    lake: Lake, dataset: str, columns: str, *aggregates: str
) -> DataFrame:
    """Aggregate a dataset eagerly, because corrupt files are only detected on read.

    A missing, unreadable or invalid dataset is treated as empty. Other errors propagate.
    """
    path = lake.path(dataset)
    schema = StructType.fromDDL(columns)
    default_metrics = create_local_dataframe(lake.spark, [], schema).selectExpr(
        *aggregates
    )
    try:
        with unreadable_as_missing(path):
            metrics_row = (
                read_table(lake.spark, path, schema).selectExpr(*aggregates).first()
            )
    except (MissingInputError, DataValidationError) as error:
        _log.warning("%s, and counts as empty", error)
        return default_metrics
    return create_local_dataframe(lake.spark, [metrics_row], default_metrics.schema)


def compute_headline_metrics(lake: Lake) -> DataFrame:
    """Return a single row with event, session, category and segment counts and forecast accuracy.

    Missing, unreadable or invalid tables are treated as empty.
    """
    return combine_summaries(
        _aggregate_dataset(
            lake, CATEGORIZED, "event_id bigint", "count(*) AS total_events"
        ),
        _aggregate_dataset(
            lake,
            SEGMENTS,
            "dominant_category string, segment_id bigint",
            "count(*) AS total_sessions",
            "count(DISTINCT dominant_category) AS category_count",
            "count(DISTINCT segment_id) AS segment_count",
        ),
        _aggregate_dataset(
            lake,
            PREDICTIONS,
            "category_correct boolean",
            "avg(int(category_correct)) AS forecast_accuracy",
        ),
    )
