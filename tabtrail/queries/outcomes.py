"""Queries that evaluate served forecasts against the actual next sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.queries.distributions import HISTOGRAM_SQL
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import CORE_FEATURES_SQL, DOMINANT_CATEGORIES_SQL
from tabtrail.reports import forecasts
from tabtrail.sources.schemas import SERVED_FEATURES


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served forecast to the device's next session and flag whether the predicted category was correct."""
    return QueryContext(spark, data_dir).outcomes


SERVED_FORECASTS_SQL = (
    "SELECT DISTINCT * FROM forecast_log WHERE predicted_category IS NOT NULL"
)

OUTCOMES_SQL = f"""
SELECT forecast_id, f.device_id, model_version, session_id AS target_session_id, dominant_category AS actual_category,
    predicted_category, predicted_category = dominant_category AS category_correct, category_confidence
FROM ({SERVED_FORECASTS_SQL}) f
ASOF JOIN ({DOMINANT_CATEGORIES_SQL}) s ON f.device_id = s.device_id AND issued_at < session_start
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category accuracy and feature prediction errors for each served model version."""
    ctx = QueryContext(spark, data_dir)
    return forecasts.model_metrics(ctx.forecast_log, ctx.features)


MODEL_METRICS_SQL = f"""
WITH errors AS (
    SELECT o.model_version, forecast_id, category_correct,
        unnest([{", ".join(f"f.predicted.{name} - s.{name}" for name in SERVED_FEATURES)}]) AS miss
    FROM ({OUTCOMES_SQL}) o JOIN ({SERVED_FORECASTS_SQL}) f USING (forecast_id)
    JOIN ({CORE_FEATURES_SQL}) s ON s.device_id = o.device_id AND session_id = target_session_id
)
SELECT model_version, count(DISTINCT forecast_id) AS forecast_count, avg(category_correct::INT) AS category_accuracy,
    count(miss) AS pair_count, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY model_version
"""


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of served forecasts per actual category."""
    return forecasts.accuracy_by_category(QueryContext(spark, data_dir).outcomes)


ACCURACY_BY_CATEGORY_SQL = f"""
SELECT actual_category, count(*) AS sample_count, count(*) FILTER (category_correct) AS correct_count,
    correct_count / sample_count AS accuracy
FROM ({OUTCOMES_SQL}) GROUP BY actual_category
"""


def forecast_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of served forecast confidence, with total and correct counts in 20 equal-width bins."""
    return forecasts.confidence_histogram(QueryContext(spark, data_dir).outcomes)


CONFIDENCE_HISTOGRAM_SQL = HISTOGRAM_SQL.format(
    values=f"SELECT category_confidence AS x, category_correct FROM ({OUTCOMES_SQL})",
    bins=20,
    counts="count(x) AS forecast_count, count(*) FILTER (category_correct) AS correct_count",
)
