"""Batch inference: generate per-device recommendations from the raw feeds using saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tabtrail.config import RunConfig
from tabtrail.errors import ModelError
from tabtrail.models.forecaster import Forecaster
from tabtrail.models.segments import SegmentModel
from tabtrail.operators.features import SEQUENCE_FEATURES
from tabtrail.operators.sequences import get_latest_windows
from tabtrail.plans.batch import build_features
from tabtrail.plans.lake import (
    FORECASTER,
    LATEST_FORECASTS,
    SEGMENT_MODEL,
    SKIPPED_DEVICES,
    Lake,
)
from tabtrail.plans.recommending import recommendation_stage
from tabtrail.plans.screening import quarantine_incomplete_sessions
from tabtrail.plans.segmentation import assign_stage
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.scratch import scratch_scope


def _load_models(lake: Lake) -> tuple[SegmentModel, Forecaster]:
    forecaster = Forecaster.load(lake.spark, lake.path(FORECASTER))
    if forecaster.scaler.names != list(SEQUENCE_FEATURES):
        raise ModelError("the saved forecaster is built on different features")
    return SegmentModel.from_table(lake.read(SEGMENT_MODEL)), forecaster


def _report_skipped(
    lake: Lake, features: DataFrame, forecasts: DataFrame, recommendations: DataFrame
) -> None:
    skipped_ids = features.select("device_id").subtract(
        recommendations.select("device_id")
    )
    skip_reasons = skipped_ids.join(
        forecasts.selectExpr("device_id", "'no_catalog' AS reason"), "device_id", "left"
    )
    skipped_devices = lake.write(
        SKIPPED_DEVICES, skip_reasons.fillna("too_few_sessions")
    )
    lake.record(
        "scoring",
        {},
        skipped_devices=dict(skipped_devices.groupBy("reason").count().collect()),
    )


def run_scoring(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Write features, segments, latest forecasts and recommendations using the saved models, without retraining.

    Both models are loaded before any table is overwritten, and the model directory is never modified.
    """
    inputs = Inputs(spark, config.input_dir)
    lake = Lake(spark, config.locations)
    settings = config.settings
    segment_model, forecaster = _load_models(lake)
    with scratch_scope(spark):
        features = build_features(
            lake, inputs.history, inputs.samples, inputs.site_list, settings
        )
        segments = assign_stage(
            lake,
            quarantine_incomplete_sessions(lake, features, settings.strict),
            segment_model,
        )
        windows = get_latest_windows(features, forecaster.window_length).select(
            "device_id", "feature_vectors"
        )
        top_predictions = lake.write(
            LATEST_FORECASTS, forecaster.distribution(windows)
        ).filter("category_rank = 1")
        latest_segments = segments.groupBy("device_id").agg(
            F.max("session_id").alias("last_session_id"),
            max_by("segment_id", "session_id").alias("segment_id"),
        )
        forecasts = latest_segments.join(top_predictions, "device_id").selectExpr(
            *latest_segments.columns,
            "category AS predicted_category",
            "probability AS category_confidence",
        )
        limits = (settings.top_k, settings.min_catalog_sessions)
        passthrough_cols = ["segment_id", "category_confidence"]
        recommendations = recommendation_stage(
            lake, forecasts, features, "last_session_id", *limits, passthrough_cols
        )
        _report_skipped(lake, features, top_predictions, recommendations)
    return recommendations
