"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from tabtrail.config import Locations
from tabtrail.operators.skew import SKEW_SPLIT_ROWS_SETTING
from tabtrail.plans.lake import Lake
from tabtrail.queries.frames import QueryContext
from tabtrail.session import build_session
from tabtrail.sources.scratch import CHECKPOINT_SETTING
from tests.fleet import write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the provided medium-sized dataset (scale factor 0.01)."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory) -> str:
    """Write a small synthetic fleet dataset with many ties, nulls and malformed strings, and return its path."""
    return write_fleet(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(scope="session")
def fleet(spark, fleet_dir) -> QueryContext:
    return QueryContext(spark, fleet_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, Locations.under(str(tmp_path / "lake")))


@pytest.fixture
def tiny_lanes(spark):
    """Lower the skew split threshold so that groups of a few dozen rows exercise the skew-handling code paths."""
    spark.conf.set(SKEW_SPLIT_ROWS_SETTING, "8")
    yield
    spark.conf.unset(SKEW_SPLIT_ROWS_SETTING)
