"""Queries for end-to-end pipeline runs and single-row summaries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabtrail.config import ForecastSettings, RunConfig
from tabtrail.models.training import Trainer
from tabtrail.operators.features import filter_complete_sessions
from tabtrail.operators.outcomes import join_forecast_outcomes
from tabtrail.plans.batch import run_from_feeds
from tabtrail.plans.dashboard import compute_headline_metrics
from tabtrail.plans.forecasting import training_stage
from tabtrail.plans.lake import (
    CATEGORIZED,
    PREDICTIONS,
    RECOMMENDATIONS,
    SEGMENT_MODEL,
    Lake,
)
from tabtrail.plans.resume import run_to_gold
from tabtrail.plans.scoring import run_scoring
from tabtrail.plans.segmentation import assign_stage
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.ingestion import COLLECTED_HISTORY_SQL, READINGS_SQL
from tabtrail.queries.memory import USAGE_OUTLIERS_SQL
from tabtrail.queries.outcomes import OUTCOMES_SQL
from tabtrail.queries.preparation import (
    ALIGNED_EVENTS_SQL,
    CATEGORIZED_EVENTS_SQL,
    DOMINANT_CATEGORIES_SQL,
    SESSION_BOUNDS_SQL,
    SESSION_FEATURES_SQL,
)
from tabtrail.queries.segments import ASSIGNED_SEGMENTS_SQL
from tabtrail.reports.overview import history_overview


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine stages and return the stored recommendations for the newly trained model's forecasts."""
    return run_from_feeds(
        spark, RunConfig(data_dir, Lake.scratch(spark).locations)
    ).read(RECOMMENDATIONS)


def fleet_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models to a separate lake, then score the raw feeds for each device's segment and recommendations."""
    ctx = QueryContext(spark, data_dir)
    model_lake = Lake.scratch(spark)
    model_lake.write(SEGMENT_MODEL, ctx.segmentation.to_table(spark))
    training_stage(model_lake, Trainer(ctx.examples), ForecastSettings())
    locations = replace(
        Lake.scratch(spark).locations, models=model_lake.locations.models
    )
    return run_scoring(spark, RunConfig(data_dir, locations))


def exports_to_gold_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold features from exports and logs in two runs; the second resumes after categorization."""
    config = RunConfig(data_dir, Lake.scratch(spark).locations)
    run_to_gold(spark, config, stop_after=CATEGORIZED)
    return run_to_gold(spark, config)[-1].rows


EXPORTS_AS_FEEDS_SQL = f"""
WITH browser_history AS (SELECT visit_id AS event_id, * FROM ({COLLECTED_HISTORY_SQL})),
ram_usage AS (SELECT line_id AS sample_id, * FROM ({READINGS_SQL}))
"""

EXPORT_FEATURES_SQL = f"{EXPORTS_AS_FEEDS_SQL} SELECT * FROM ({SESSION_FEATURES_SQL})"


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events, segments and forecast outcomes, then compute the dashboard KPIs from them."""
    ctx = QueryContext(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.write(CATEGORIZED, ctx.categorized)
    assign_stage(lake, filter_complete_sessions(ctx.stored_features), ctx.segmentation)
    lake.write(
        PREDICTIONS, join_forecast_outcomes(ctx.forecast_log, ctx.stored_features)
    )
    return compute_headline_metrics(lake)


HEADLINE_METRICS_SQL = f"""
SELECT (SELECT count(*) FROM browser_history) AS total_events, count(*) AS total_sessions,
    count(DISTINCT dominant_category) AS category_count, count(DISTINCT segment_id) AS segment_count,
    (SELECT avg(category_correct::INT) FROM ({OUTCOMES_SQL})) AS forecast_accuracy
FROM ({ASSIGNED_SEGMENTS_SQL}) JOIN ({DOMINANT_CATEGORIES_SQL}) USING (device_id, session_id)
"""


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full history with 15 metrics on volume, duplicates, missing values and memory usage."""
    ctx = QueryContext(spark, data_dir)
    return history_overview(ctx.history, ctx.aligned, ctx.categorizer)


HISTORY_OVERVIEW_SQL = f"""
WITH sessions AS ({SESSION_BOUNDS_SQL})
SELECT count(*) AS total_events, count(DISTINCT domain) AS unique_domains, count(DISTINCT url) AS unique_urls,
    (SELECT count(DISTINCT category) FROM ({CATEGORIZED_EVENTS_SQL})) AS unique_categories,
    (SELECT count(*) FROM sessions) AS total_sessions,
    (SELECT round_even(avg(100 * event_count), 0) / 100 FROM sessions) AS avg_events_per_session,
    (SELECT round_even(avg(100 * seconds) / 60, 0) / 100 FROM sessions) AS avg_session_duration_minutes,
    count(*) - count(DISTINCT (device_id, event_time, url, title, domain, visit_count)) AS duplicate_rows,
    count(*) - count(DISTINCT (device_id, event_time, url)) AS duplicate_events,
    count(*) - count(domain) AS missing_domains, count(*) - count(url) AS missing_urls,
    avg(usage_percent) AS mean_ram_usage, median(usage_percent) AS median_ram_usage,
    max(usage_percent) AS max_ram_usage, (SELECT count(*) FROM ({USAGE_OUTLIERS_SQL})) AS ram_outliers
FROM ({ALIGNED_EVENTS_SQL})
"""
