"""Queries that build, split and describe the forecaster's training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.functions.times import TIMES_OF_DAY
from tabtrail.models.examples import compute_training_scaling_stats
from tabtrail.operators import sequences
from tabtrail.operators.features import NUMERIC_FEATURES, SEQUENCE_FEATURES
from tabtrail.plans.forecasting import sequence_stage
from tabtrail.plans.lake import Lake
from tabtrail.plans.preparation import publish_stage
from tabtrail.plans.screening import quarantine_incomplete_sessions
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.preparation import COMPLETE_SESSIONS_SQL
from tabtrail.reports import forecasts
from tabtrail.sources.scratch import materialize


def behavior_sequences_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store training examples of five consecutive sessions of a device, with the next session as the target."""
    lake = Lake.scratch(spark)
    features = publish_stage(lake, QueryContext(spark, data_dir).stored_features)
    quarantine_incomplete_sessions(lake, features)
    return sequence_stage(lake, features)


SESSION_VECTORS_SQL = f"""
SELECT device_id, session_id, session_start, session_end, dominant_category,
    [{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)},
     {", ".join(f"(time_of_day = '{name}')::DOUBLE" for name in TIMES_OF_DAY)}] AS vector
FROM ({COMPLETE_SESSIONS_SQL})
"""

SEQUENCES_SQL = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY session_start) - 6 AS sequence_id,
    list(session_id) OVER w AS session_ids, min(session_start) OVER w AS start_time, session_start AS end_time,
    list(vector) OVER w AS feature_vectors, session_id AS target_session_id, dominant_category AS target_category,
    vector AS target_features
FROM ({SESSION_VECTORS_SQL})
WINDOW w AS (PARTITION BY device_id ORDER BY session_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY sequence_id >= 0
"""


def _build_sequence_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize example keys and targets. Column pruning avoids computing the feature vectors."""
    examples = sequences.behavior_sequences(QueryContext(spark, data_dir).features)
    return materialize(
        examples.select(
            "device_id",
            "sequence_id",
            "target_session_id",
            "end_time",
            "target_category",
        )
    )


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split examples chronologically into train/validation/test (80/10/10) to prevent temporal leakage."""
    return sequences.chronological_index(
        _build_sequence_targets(spark, data_dir).drop("target_category")
    )


SPLIT_SEQUENCES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY end_time, device_id) - 1 AS time_index,
    CASE WHEN time_index < greatest(1, 8 * count(*) OVER () // 10) THEN 'train'
         WHEN time_index < greatest(2, 9 * count(*) OVER () // 10) THEN 'validation' ELSE 'test' END AS split_name
FROM ({SEQUENCES_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT device_id, sequence_id, target_session_id, end_time, time_index, split_name FROM ({SPLIT_SEQUENCES_SQL})
"""


def sequence_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forecaster's feature scaler on the training examples only."""
    return compute_training_scaling_stats(
        sequences.with_split(QueryContext(spark, data_dir).sequences)
    )


TRAINING_SCALING_SQL = f"""
WITH vectors AS (
    SELECT unnest(list_append(feature_vectors, target_features)) AS vector
    FROM ({SPLIT_SEQUENCES_SQL}) WHERE split_name = 'train'
), cells AS (
    SELECT unnest(range(len(vector)))::INT AS feature_index, unnest({list(SEQUENCE_FEATURES)}) AS feature,
        unnest(vector) AS x
    FROM vectors
)
SELECT feature_index, feature, avg(x) AS feature_mean, if(min(x) = max(x), 1, stddev_pop(x)) AS feature_scale
FROM cells GROUP BY feature_index, feature
"""


def target_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a label index to each target category and report the class distribution per split."""
    return forecasts.target_vocabulary(
        sequences.with_split(_build_sequence_targets(spark, data_dir))
    )


TARGET_VOCABULARY_SQL = f"""
SELECT target_category AS category, (row_number() OVER (ORDER BY target_category) - 1)::INT AS label_index,
    {", ".join(f"count(*) FILTER (split_name = '{split}') AS {split}_count" for split in sequences.SPLITS)}
FROM ({SPLIT_SEQUENCES_SQL}) GROUP BY target_category
"""


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class and persistence baselines that a model must outperform."""
    return forecasts.naive_baselines(
        sequences.with_split(_build_sequence_targets(spark, data_dir))
    )


NAIVE_BASELINES_SQL = f"""
WITH examples AS ({SPLIT_SEQUENCES_SQL}),
commonest AS (
    SELECT target_category FROM examples WHERE split_name = 'train' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), guesses AS (
    SELECT target_category AS actual, (FROM commonest) AS usual,
        lag(target_category) OVER (PARTITION BY device_id ORDER BY time_index) AS previous
    FROM examples WHERE split_name = 'test'
), scores(baseline, guessed_category, scored_count, correct_count) AS (
    SELECT 'majority', (FROM commonest), count(usual), count(*) FILTER (usual = actual) FROM guesses
    UNION ALL SELECT 'persistence', NULL, count(previous), count(*) FILTER (previous = actual) FROM guesses
)
SELECT *, correct_count / nullif(scored_count, 0) AS accuracy FROM scores
"""


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's input for a live forecast from its five most recent complete sessions."""
    return sequences.get_latest_windows(QueryContext(spark, data_dir).features)


LATEST_WINDOWS_SQL = f"""
SELECT device_id, list(session_id ORDER BY session_start)[-5:] AS session_ids,
    list(vector ORDER BY session_start)[-5:] AS feature_vectors, max(session_end) AS last_session_end
FROM ({SESSION_VECTORS_SQL}) GROUP BY device_id HAVING count(*) >= 5
"""


def category_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session feature vector per category, for what-if forecasts."""
    return sequences.build_category_profiles(QueryContext(spark, data_dir).features)


CATEGORY_PROFILES_SQL = f"""
SELECT dominant_category AS category, count(*) AS session_count,
    [{", ".join(f"avg(vector[{index + 1}])" for index in range(len(SEQUENCE_FEATURES)))}] AS mean_features
FROM ({SESSION_VECTORS_SQL}) GROUP BY dominant_category
"""
