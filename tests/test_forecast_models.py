"""Tests for the forecast models' input validation and tuning settings."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabtrail.config import ForecastSettings, TuningSettings
from tabtrail.errors import DataValidationError, SettingError
from tabtrail.models.examples import SequenceDataset
from tabtrail.plans.lake import PREDICTIONS
from tabtrail.queries.sequences import LATEST_WINDOWS_SQL, SPLIT_SEQUENCES_SQL
from tabtrail.sources.scratch import materialize, session_setting
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import run_sql
from tests.fleet import at

FAST_SETTINGS = ForecastSettings(
    hidden_size=16,
    learning_rate=0.02,
    dropout=0.1,
    epochs=8,
    patience=8,
    block_rows=320,
)
FEATURE_NAMES = ["signal", "noise"]


@pytest.fixture(scope="module")
def echoes(spark):
    """Return three-session windows whose target equals the oldest session, so a model needs the full lookback."""
    windows = np.random.default_rng(5).normal(50, 10, (800, 3, 2)).tolist()
    categories = ["high" if window[0][0] > 50 else "low" for window in windows]
    rows = [
        (i % 7, i, at(i), window, categories[i], window[0])
        for i, window in enumerate(windows)
    ]
    schema = """device_id long, target_session_id long, end_time timestamp, feature_vectors array<array<double>>,
        target_category string, target_features array<double>"""
    return materialize(create_local_dataframe(spark, rows, schema))


@pytest.fixture(scope="module")
def fleet_examples(fleet_dir) -> pd.DataFrame:
    """Return the fleet's examples with split labels, sorted by key and computed without Spark."""
    columns, rows = run_sql(
        f"FROM ({SPLIT_SEQUENCES_SQL}) ORDER BY device_id, target_session_id", fleet_dir
    )
    return pd.DataFrame(rows, columns=columns)


def make_random_block(n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    windows, targets = (
        rng.normal(size=shape).astype(np.float32)
        for shape in ((n_rows, 5, 32), (n_rows, 32))
    )
    return windows, targets, rng.integers(17, size=n_rows)


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("target_category"), "lacks the columns target_category"),
        (lambda df: df.limit(2), "at least three"),
        (
            lambda df: df.withColumn("target_features", lit([1.0, float("nan")])),
            "800 sequences",
        ),
        (
            lambda df: df.withColumn("target_features", lit([1.0, None])),
            "800 sequences",
        ),
        (
            lambda df: df.withColumn(
                "feature_vectors", F.slice("feature_vectors", 1, 2)
            ),
            "800 sequences",
        ),
    ],
)
def test_invalid_sequences_are_rejected(echoes, spoil, complaint):
    with pytest.raises(DataValidationError, match=complaint):
        SequenceDataset.prepare(spoil(echoes), 3, names=FEATURE_NAMES)


def test_empty_search_space_is_rejected():
    with pytest.raises(SettingError, match="empty"):
        TuningSettings(search_space={})
