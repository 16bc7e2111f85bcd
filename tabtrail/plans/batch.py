"""The nine-stage batch pipeline, run from the history and memory feeds or from raw exports and logs.

Each stage reads the persisted output of upstream stages, so a failure leaves all earlier tables intact and
a lost executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tabtrail.config import RunConfig, Settings
from tabtrail.errors import MissingInputError
from tabtrail.models.examples import SequenceDataset
from tabtrail.models.forecaster import Forecaster
from tabtrail.models.training import Trainer
from tabtrail.operators.features import select_segment_features
from tabtrail.operators.nearest import to_event_skew_splits
from tabtrail.operators.sequences import get_latest_windows
from tabtrail.plans import lake as datasets
from tabtrail.plans.forecasting import (
    prediction_stage,
    sequence_stage,
    training_stage,
    tuning_stage,
)
from tabtrail.plans.ingest import (
    ingest_history,
    ingest_memory_log,
    ingest_site_list,
    ingest_uploads,
    readings_as_samples,
    visits_as_events,
)
from tabtrail.plans.lake import Lake
from tabtrail.plans.preparation import (
    align_stage,
    categorize_stage,
    validate_feeds,
    feature_stage,
    publish_stage,
    session_stage,
)
from tabtrail.plans.recommending import recommendation_stage
from tabtrail.plans.screening import quarantine_incomplete_sessions
from tabtrail.plans.segmentation import segment_stage
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.scratch import scratch_scope
from tabtrail.sources.tables import is_write_complete, create_local_dataframe

MANIFEST_DATASETS = (
    datasets.HISTORY,
    datasets.RAM_USAGE,
    datasets.ALIGNED,
    datasets.CATEGORIZED,
    datasets.SESSIONS,
    datasets.SILVER_FEATURES,
    datasets.FEATURES,
    datasets.SEGMENTS,
    datasets.SEQUENCES,
    datasets.PREDICTIONS,
    datasets.RECOMMENDATIONS,
)


def build_features(
    lake: Lake,
    history: DataFrame,
    samples: DataFrame,
    site_list: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Run the first five stages: align, categorize, sessionize, build features and publish them."""
    lake.record("run", asdict(settings))
    lookup = ingest_site_list(lake, site_list, settings.strict)
    validation_result = validate_feeds(history, samples, settings.tolerance_seconds)
    aligned = align_stage(
        lake, history, samples, settings.tolerance_seconds, validation_result
    )
    categorized = categorize_stage(lake, aligned, lookup)
    sessionized = session_stage(
        lake,
        categorized,
        settings.inactivity_minutes,
        to_event_skew_splits(validation_result.lanes),
    )
    return publish_stage(lake, feature_stage(lake, sessionized))


def run_stages(
    lake: Lake,
    history: DataFrame,
    samples: DataFrame,
    site_list: DataFrame,
    settings: Settings,
) -> None:
    """Build the features, then run the segmentation, sequence, forecasting and recommendation stages."""
    features = build_features(lake, history, samples, site_list, settings)
    valid_sessions = quarantine_incomplete_sessions(
        lake,
        features,
        settings.strict,
        select_segment_features(settings.segments.exclude),
    )
    segment_stage(lake, valid_sessions, settings.segments)
    examples = prepare_examples(
        sequence_stage(lake, features, settings.window_length), settings
    )
    forecasts = prediction_stage(
        lake, examples, training_stage(lake, Trainer(examples), settings.forecast).model
    )
    recommendation_stage(
        lake,
        forecasts,
        features,
        "target_session_id",
        settings.top_k,
        settings.min_catalog_sessions,
    )


def prepare_examples(sequences: DataFrame, settings: Settings) -> SequenceDataset:
    """Split stored sequences into train, validation and test sets using the configured percentages."""
    return SequenceDataset.prepare(
        sequences,
        settings.window_length,
        settings.train_percent,
        settings.validation_percent,
    )


def run_from_feeds(spark: SparkSession, config: RunConfig) -> Lake:
    """Run all stages on the history feed, the memory feed and the site list in the input folder."""
    inputs = Inputs(spark, config.input_dir)
    lake = Lake(spark, config.locations)
    with scratch_scope(spark):
        run_stages(
            lake, inputs.history, inputs.samples, inputs.site_list, config.settings
        )
    return lake


def run_from_exports(spark: SparkSession, config: RunConfig) -> Lake:
    """Run all stages on the browser exports, the memory log and the site list in the input folder.

    Memory log ingestion is skipped if a previous run completed it.
    """
    inputs = Inputs(spark, config.input_dir)
    lake = Lake(spark, config.locations)
    settings = config.settings
    with scratch_scope(spark):
        if is_write_complete(spark, lake.path(datasets.RAM_USAGE)):
            readings = lake.read(datasets.RAM_USAGE)
        else:
            readings = ingest_memory_log(
                lake, inputs.memory_log(settings.multiline_logs), settings.strict
            )
        history = ingest_history(lake, inputs.exported_history)
        run_stages(
            lake,
            visits_as_events(history),
            readings_as_samples(readings),
            inputs.site_list,
            settings,
        )
    return lake


def run_upload_ingest(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Ingest raw history from the uploaded database files in the input folder."""
    with scratch_scope(spark):
        return ingest_uploads(
            Lake(spark, config.locations), Inputs(spark, config.input_dir).uploads
        )


def run_tuning(spark: SparkSession, config: RunConfig) -> Lake:
    """Tune the forecaster on the stored sequences, and overwrite the model and predictions with the best result."""
    lake = Lake(spark, config.locations)
    settings = config.settings
    with scratch_scope(spark):
        examples = prepare_examples(lake.read(datasets.SEQUENCES), settings)
        tuning_stage(lake, examples, settings.forecast, settings.tuning)
    return lake


def run_latest_forecast(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Write a forecast of each device's next session, using the stored features and the saved model."""
    lake = Lake(spark, config.locations)
    model = Forecaster.load(spark, lake.path(datasets.FORECASTER))
    windows = get_latest_windows(lake.read(datasets.FEATURES), model.window_length)
    return lake.write(
        datasets.LATEST_FORECASTS,
        model.distribution(windows.select("device_id", "feature_vectors")),
    )


def build_manifest(lake: Lake) -> DataFrame:
    """Return row and device counts for each table of a run. Only rank-1 recommendations are counted.

    Tables missing from the lake, such as the raw tables after a run from the feeds, are omitted.
    """

    def read_device_ids(dataset: str) -> DataFrame:
        layer, name = dataset.split("/")
        df = lake.spark.read.schema(
            "device_id bigint, recommendation_rank int"
        ).parquet(lake.path(dataset))
        filtered = df.filter("coalesce(recommendation_rank, 1) = 1")
        return filtered.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS dataset", "device_id"
        )

    existing_datasets = [
        dataset
        for dataset in MANIFEST_DATASETS
        if is_write_complete(lake.spark, lake.path(dataset))
    ]
    if not existing_datasets:
        raise MissingInputError("the lake holds no tables yet")
    # Add a placeholder row with a null device_id so that empty tables still appear in the manifest.
    placeholder_rows = [(*dataset.split("/"), None) for dataset in existing_datasets]
    placeholder_df = create_local_dataframe(
        lake.spark, placeholder_rows, "layer string, dataset string, device_id bigint"
    ).coalesce(1)
    return (
        reduce(DataFrame.union, map(read_device_ids, existing_datasets), placeholder_df)
        .groupBy("layer", "dataset")
        .agg(
            count("device_id").alias("row_count"),
            count_distinct("device_id").alias("device_count"),
        )
    )
