"""Evaluation metrics and summary reports for forecasts and the recommendations derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from tabtrail.operators.outcomes import get_served_forecasts, with_next_session
from tabtrail.operators.sequences import SPLITS
from tabtrail.operators.tallies import histogram
from tabtrail.sources.schemas import SERVED_FEATURES


def model_metrics(forecast_log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute category accuracy per model version, plus MSE, RMSE and MAE pooled across predicted features."""
    forecasts = get_served_forecasts(
        forecast_log, ["issued_at", "model_version", "predicted"]
    )
    targets = features.select(
        "device_id", "session_start", "dominant_category", *SERVED_FEATURES
    )
    errors = [f"(predicted.{name} - target.{name})" for name in SERVED_FEATURES]
    pair_count_sql = " + ".join(f"count({error})" for error in errors)

    def build_pooled_mean_sql(template: str) -> str:
        return f"try_divide({' + '.join(f'coalesce(sum({template.format(error)}), 0)' for error in errors)}, {pair_count_sql})"

    return (
        with_next_session(forecasts, targets)
        .groupBy("model_version")
        .agg(
            count("*").alias("forecast_count"),
            expr(
                "avg(int(predicted_category = target.dominant_category)) AS category_accuracy"
            ),
            expr(f"{pair_count_sql} AS pair_count"),
            expr(f"{build_pooled_mean_sql('pow({}, 2)')} AS mse"),
            expr(f"sqrt({build_pooled_mean_sql('pow({}, 2)')}) AS rmse"),
            expr(f"{build_pooled_mean_sql('abs({})')} AS mae"),
        )
    )


def accuracy_by_category(outcomes: DataFrame) -> DataFrame:
    """Compute forecast accuracy per actual category."""
    return (
        outcomes.groupBy("actual_category")
        .agg(
            count("*").alias("sample_count"),
            count_if("category_correct").alias("correct_count"),
        )
        .selectExpr("*", "correct_count / sample_count AS accuracy")
    )


def confidence_histogram(outcomes: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of forecast confidence, with total and correct forecast counts per bin."""
    count_aggs = {
        "forecast_count": count("*"),
        "correct_count": count_if("category_correct"),
    }
    return histogram(outcomes, col("category_confidence"), bins, **count_aggs)


def feature_errors(predictions: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute bias, MAE and RMSE of ``predicted_features`` against ``actual_features``, in each feature's units."""
    return (
        predictions.select(
            "*", posexplode(lit(list(feature_names))).alias("feature_index", "feature")
        )
        .selectExpr(
            "*",
            "predicted_features[feature_index] - actual_features[feature_index] AS error",
        )
        .groupBy("feature_index", "feature")
        .agg(
            count("*").alias("sample_count"),
            avg("error").alias("bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def target_vocabulary(examples: DataFrame) -> DataFrame:
    """Assign label indices to target categories in code point order and count their examples per split."""
    counts = examples.groupBy(col("target_category").alias("category")).agg(
        *(
            expr(f"count_if(split_name = '{split}') AS {split}_count")
            for split in SPLITS
        )
    )
    # An unpartitioned window is safe here: the input has only one row per category.
    label_index = row_number().over(Window.orderBy("category")) - 1
    return counts.select(
        "category",
        label_index.alias("label_index"),
        *(f"{split}_count" for split in SPLITS),
    )


def naive_baselines(examples: DataFrame) -> DataFrame:
    """Compute test accuracy for two baselines: the training majority class and the device's previous target."""
    train_counts = (
        examples.filter("split_name = 'train'").groupBy("target_category").count()
    )
    majority_class = train_counts.agg(
        expr("min_by(target_category, (-count, target_category))")
    ).scalar()
    test_examples = examples.filter("split_name = 'test'")
    previous_target = lag("target_category").over(
        Window.partitionBy("device_id").orderBy("end_time")
    )

    def score(
        baseline: str, prediction: Column, reported_category: Column
    ) -> DataFrame:
        return (
            test_examples.withColumn("guess", prediction)
            .agg(
                count("guess").alias("scored_count"),
                expr("count_if(guess = target_category) AS correct_count"),
            )
            .select(
                lit(baseline).alias("baseline"),
                reported_category.alias("guessed_category"),
                "*",
            )
        )

    scores = score("majority", majority_class, majority_class).union(
        score("persistence", previous_target, lit(None).cast("string"))
    )
    return scores.selectExpr("*", "try_divide(correct_count, scored_count) AS accuracy")


def score_by_rank(recommendations: DataFrame) -> DataFrame:
    """Compute the recommendation count, mean score and number matching the predicted category, per rank."""
    return recommendations.groupBy("recommendation_rank").agg(
        count("*").alias("recommendation_count"),
        avg("score").alias("mean_score"),
        expr("count_if(recommended_category = predicted_category) AS forecast_matches"),
    )


def score_histogram(recommendations: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of recommendation scores."""
    return histogram(
        recommendations, col("score"), bins, recommendation_count=count("*")
    )


def rows_by_forecast(recommendations: DataFrame) -> DataFrame:
    """Count recommendations and forecasts (rank-1 rows) per predicted category, with its share of forecasts."""
    counts = recommendations.groupBy("predicted_category").agg(
        count("*").alias("recommendation_count"),
        expr("count_if(recommendation_rank = 1) AS forecast_count"),
    )
    # An unpartitioned window is safe here: the input has only one row per category.
    return counts.selectExpr(
        "*", "forecast_count / sum(forecast_count) OVER () AS forecast_share"
    )


def hit_rates(replayed_rankings: DataFrame, top_k: int = 5) -> DataFrame:
    """Compute hit rate@k of the replayed rankings per model version, for k from 1 to ``top_k``."""
    rank_counts = replayed_rankings.groupBy(
        "model_version", "rank", "habit_rank"
    ).count()

    def count_forecasts(condition: str, alias: str) -> Column:
        return expr(f"sum(if({condition}, count, 0)) AS {alias}")

    return (
        rank_counts.selectExpr("*", f"explode(sequence(1, {top_k})) AS top_k")
        .groupBy("model_version", "top_k")
        .agg(
            count_forecasts("rank IS NOT NULL", "scored_count"),
            count_forecasts("rank IS NULL", "skipped_count"),
            count_forecasts("rank BETWEEN 1 AND top_k", "hit_count"),
            count_forecasts("habit_rank BETWEEN 1 AND top_k", "habit_hit_count"),
        )
        .withColumns(
            {
                f"{metric}_rate": try_divide(f"{metric}_count", "scored_count")
                for metric in ("hit", "habit_hit")
            }
        )
    )


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Summarise recommendation coverage in one row. Each forecast is counted by its single rank-1 row."""
    return recommendations.agg(
        count("*").alias("total_recommendations"),
        expr("count_if(recommendation_rank = 1) AS forecast_count"),
        count_distinct("recommended_category").alias("category_count"),
        F.max("recommendation_rank").alias("max_rank"),
        expr("bround(avg(int(reason ILIKE '%forecast%')), 3) AS forecast_reason_share"),
    )
