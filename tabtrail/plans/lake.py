"""Storage layout and access for a run's tables, models and run records."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabtrail.config import Locations
from tabtrail.errors import MissingInputError
from tabtrail.sources import files
from tabtrail.sources.scratch import new_scratch_path
from tabtrail.sources.store import Store
from tabtrail.sources.tables import is_write_complete, read_table, write_table

HISTORY = "raw/history"
RAM_USAGE = "raw/ram_usage"
RAM_QUARANTINE = "raw/ram_quarantine"
UPLOAD_QUARANTINE = "raw/upload_quarantine"
SITE_LOOKUP = "raw/site_lookup"

ALIGNED = "silver/aligned"
CATEGORIZED = "silver/categorized"
SESSIONS = "silver/sessions"
SILVER_FEATURES = "silver/session_features"
INCOMPLETE_SESSIONS = "silver/incomplete_sessions"
SHAREABLE_HISTORY = "silver/shareable_history"

FEATURES = "gold/session_features"
SEGMENTS = "gold/session_segments"
SEQUENCES = "gold/behavior_sequences"
SEQUENCE_NAMES = "gold/sequence_features.json"
PREDICTIONS = "gold/predictions"
RECOMMENDATIONS = "gold/recommendations"
LATEST_FORECASTS = "gold/latest_forecasts"
LIVE = "gold/live"

SCALER = "models/segment_scaler.json"
COMPONENTS = "models/principal_components.json"
SEGMENT_MODEL = "models/segment_model"
FORECASTER = "models/forecaster.json"
LINEAR_FORECASTER = "models/linear_forecaster.json"
STUDIES = "models/studies"

SEGMENT_PROFILE = "reports/segment_profile"
REPEATED_DOMAINS = "reports/repeated_domains"
ROWS_BY_FORECAST = "reports/recommendations_by_forecast"
SKIPPED_DEVICES = "reports/skipped_devices"
RUNS = "reports/runs"

_RUN_RECORD_SCHEMA = "run_id string, stage string, recorded_at timestamp, parameters map<string, string>, metrics map<string, string>"

_log = logging.getLogger("tabtrail")


class Lake:
    """Data lake access for one run. Datasets are named ``layer/name`` and always stored under the layer's directory."""

    def __init__(self, spark: SparkSession, locations: Locations):
        self.spark, self.locations = spark, locations
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.metrics: dict[str, dict[str, Any]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, Locations.under(new_scratch_path(spark, "lake")))

    def path(self, dataset: str) -> str:
        """Return the storage path of a dataset."""
        layer, name = dataset.split("/", 1)
        return f"{getattr(self.locations, layer).rstrip('/')}/{name}"

    def read(self, dataset: str) -> DataFrame:
        """Read a table. A partially written table is treated as missing."""
        if not is_write_complete(self.spark, self.path(dataset)):
            raise MissingInputError(
                f"{self.path(dataset)} is missing or was not written to its end"
            )
        return read_table(self.spark, self.path(dataset))

    def write(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored data."""
        return write_table(rows, self.path(dataset))

    def store(self, name: str) -> Store:
        """Return the table store for an incremental or streaming job."""
        return Store(self.spark, f"{self.path(LIVE)}/{name}")

    def record(self, stage: str, parameters: Mapping[str, Any], **metrics: Any) -> None:
        """Log and save a stage's parameters and metrics."""
        _log.info("%s: %s", stage, metrics)
        self.metrics[stage] = metrics
        entry = {
            "run_id": self.run_id,
            "stage": stage,
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        path = f"{self.path(RUNS)}/{self.run_id}/{stage}.json"
        files.write_json(
            self.spark,
            path,
            entry | {"parameters": dict(parameters), "metrics": metrics},
        )

    def runs(self) -> DataFrame:
        """Read all run records in this lake, one row per run and stage."""
        return self.spark.read.schema(_RUN_RECORD_SCHEMA).json(
            self.path(RUNS), recursiveFileLookup=True
        )
