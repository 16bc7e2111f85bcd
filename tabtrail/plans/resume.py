"""Resumable pipeline from raw exports to gold features that skips completed stages on restart.

Each completed table has a marker containing a digest of its input files, parameters and upstream build IDs.
A stage is skipped if and only if that digest matches. The marker is written last and removed when the table
is overwritten, so a partially written table never has one.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabtrail.config import RunConfig
from tabtrail.plans import ingest, preparation
from tabtrail.plans import lake as datasets
from tabtrail.plans.lake import Lake
from tabtrail.sources import files
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.scratch import scratch_scope
from tabtrail.sources.tables import listing_digest

COMPLETION_MARKER = "_FINISHED.json"


class StageResult(NamedTuple):
    """A stage's output table, its build ID, and whether it was reused from an earlier run."""

    dataset: str
    rows: DataFrame
    build: str
    was_skipped: bool


def _run_or_reuse_stage(
    lake: Lake,
    dataset: str,
    stage_fn: Callable[..., DataFrame],
    *upstream: StageResult,
    given: object = None,
) -> StageResult:
    """Call ``stage_fn`` with the lake and the ``upstream`` DataFrames, or reuse its output if it is up to date."""
    marker_path = f"{lake.path(dataset)}/{COMPLETION_MARKER}"
    digest = hashlib.sha256(
        json.dumps([given, [stage.build for stage in upstream]]).encode()
    ).hexdigest()
    if files.exists(lake.spark, marker_path):
        marker = files.read_json(lake.spark, marker_path)
        if marker["digest"] == digest:
            return StageResult(dataset, lake.read(dataset), marker["build"], True)
    with scratch_scope(lake.spark):
        output = stage_fn(lake, *(stage.rows for stage in upstream))
        build_id = uuid.uuid4().hex
    files.publish_json(lake.spark, marker_path, {"digest": digest, "build": build_id})
    return StageResult(dataset, output, build_id, False)


def run_resumable_stages(
    spark: SparkSession, config: RunConfig
) -> Iterator[StageResult]:
    """Run or reuse each stage in order and yield its result. The caller may stop after any stage."""
    inputs = Inputs(spark, config.input_dir)
    lake = Lake(spark, config.locations)
    settings = config.settings

    def ingest_history(lake: Lake) -> DataFrame:
        return ingest.ingest_history(lake, inputs.exported_history)

    def ingest_memory_log(lake: Lake) -> DataFrame:
        return ingest.ingest_memory_log(
            lake, inputs.memory_log(settings.multiline_logs), settings.strict
        )

    def ingest_site_list(lake: Lake) -> DataFrame:
        return ingest.ingest_site_list(lake, inputs.site_list, settings.strict)

    def align(lake: Lake, visits: DataFrame, readings: DataFrame) -> DataFrame:
        events = ingest.visits_as_events(visits)
        samples = ingest.readings_as_samples(readings)
        return preparation.align_stage(
            lake, events, samples, settings.tolerance_seconds
        )

    def sessionize(lake: Lake, events: DataFrame) -> DataFrame:
        return preparation.session_stage(lake, events, settings.inactivity_minutes)

    history_deps = [
        listing_digest(spark, inputs.path(name))
        for name in ("history_visits", "history_urls")
    ]
    memory_log_deps = [
        listing_digest(spark, inputs.path("ram_log")),
        settings.strict,
        settings.multiline_logs,
    ]
    site_list_deps = [
        listing_digest(spark, inputs.path("domain_category_map")),
        settings.strict,
    ]
    yield (
        visits := _run_or_reuse_stage(
            lake, datasets.HISTORY, ingest_history, given=history_deps
        )
    )
    yield (
        readings := _run_or_reuse_stage(
            lake, datasets.RAM_USAGE, ingest_memory_log, given=memory_log_deps
        )
    )
    yield (
        lookup := _run_or_reuse_stage(
            lake, datasets.SITE_LOOKUP, ingest_site_list, given=site_list_deps
        )
    )
    yield (
        aligned := _run_or_reuse_stage(
            lake,
            datasets.ALIGNED,
            align,
            visits,
            readings,
            given=settings.tolerance_seconds,
        )
    )
    yield (
        categorized := _run_or_reuse_stage(
            lake, datasets.CATEGORIZED, preparation.categorize_stage, aligned, lookup
        )
    )
    yield (
        sessions := _run_or_reuse_stage(
            lake,
            datasets.SESSIONS,
            sessionize,
            categorized,
            given=settings.inactivity_minutes,
        )
    )
    yield (
        features := _run_or_reuse_stage(
            lake, datasets.SILVER_FEATURES, preparation.feature_stage, sessions
        )
    )
    yield _run_or_reuse_stage(
        lake, datasets.FEATURES, preparation.publish_stage, features
    )


def run_to_gold(
    spark: SparkSession, config: RunConfig, stop_after: str = datasets.FEATURES
) -> list[StageResult]:
    """Build gold features from exports and logs, skipping stages that are up to date.

    Stops after the stage that writes the ``stop_after`` dataset.
    """
    results = []
    for stage in run_resumable_stages(spark, config):
        results.append(stage)
        if stage.dataset == stop_after:
            break
    return results
