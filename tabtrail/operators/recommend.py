"""Category recommendations that combine a forecast with the device's historical category affinities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    sequence,
    struct,
    unix_micros,
    when,
)

from tabtrail.errors import require_setting
from tabtrail.operators.outcomes import get_served_forecasts, with_next_session
from tabtrail.operators.sessions import threshold_micros
from tabtrail.operators.skew import join_lookup
from tabtrail.operators.validation import require_columns

# The explanations shown to the user.
FORECAST_REASON = "Matches the LSTM next-session forecast"
AFFINITY_REASON = "Frequently observed in your browsing history"

# SQL expressions over the ``_habits`` and ``predicted_category`` columns.
_CANDIDATES_SQL = """
    if(array_contains(_habits.category, predicted_category), _habits,
       array_append(_habits, (predicted_category AS category, 0L AS session_count, 0D AS historical_affinity)))"""
_CANDIDATES_BY_SCORE_SQL = f"""
    sort_array(transform({_CANDIDATES_SQL}, candidate -> named_struct(
        'penalty', -(candidate.historical_affinity + int(candidate.category = predicted_category)),
        'rarity', -candidate.session_count,
        'category', candidate.category)))"""
_CATEGORIES_BY_FREQUENCY_SQL = "sort_array(transform(_habits, own -> (-own.session_count AS rarity, own.category AS category)))"


def build_category_catalog(sessions: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return, for each device, the categories that are dominant in at least ``min_sessions`` sessions.

    ``historical_affinity`` is the category's share of the device's sessions in those categories.
    """
    require_columns(sessions, ["device_id", "dominant_category"], "the sessions")
    total_catalog_sessions = F.sum("session_count").over(
        Window.partitionBy("device_id")
    )
    return (
        sessions.dropna(subset="dominant_category")
        .groupBy("device_id", col("dominant_category").alias("category"))
        .agg(count("*").alias("session_count"))
        .filter(col("session_count") >= min_sessions)
        .withColumn(
            "historical_affinity", col("session_count") / total_catalog_sessions
        )
    )


def _habits(catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    catalog_entry = struct("category", "session_count", "historical_affinity")
    return catalog.groupBy(*keys).agg(collect_list(catalog_entry).alias("_habits"))


def recommend(
    forecasts: DataFrame, catalog: DataFrame, forecast_id_column: str, top_k: int = 5
) -> DataFrame:
    """Rank up to ``top_k`` categories for each forecast, excluding devices with no catalog entries.

    Candidates are the device's catalog categories and the predicted category. The score is the affinity, plus 1
    for the predicted category. Ties are broken by session count descending, then name ascending.
    ``forecast_id_column`` uniquely identifies a forecast within a device. Ranking uses array functions within
    each row, so only the join shuffles.
    """
    require_setting(top_k >= 1, "top_k must be at least 1")
    require_columns(
        forecasts,
        ["device_id", forecast_id_column, "predicted_category"],
        "the forecasts",
    )
    affinities = _habits(catalog, ["device_id"])
    return (
        join_lookup(
            forecasts.dropna(subset="predicted_category"), affinities, ["device_id"]
        )
        .selectExpr(
            "*",
            f"posexplode(slice({_CANDIDATES_BY_SCORE_SQL}, 1, {top_k})) AS (_position, _choice)",
        )
        .selectExpr(
            *forecasts.columns,
            "_position + 1 AS recommendation_rank",
            "_choice.category AS recommended_category",
            "-_choice.penalty AS score",
            f"if(_choice.category = predicted_category, '{FORECAST_REASON}', '{AFFINITY_REASON}') AS reason",
        )
    )


def _build_point_in_time_catalogs(
    sessions: DataFrame, cutoffs: DataFrame, min_sessions: int
) -> DataFrame:
    """Build a catalog from the first ``known`` sessions for each ``(device_id, known)`` pair in ``cutoffs``.

    A category's running count is forward-filled until its next session, so each device produces at most one row per
    session and category, regardless of the number of forecasts.
    """
    category_window = Window.partitionBy("device_id", "dominant_category").orderBy(
        "session_id"
    )
    last_session_id = F.max("session_id").over(Window.partitionBy("device_id"))
    running_counts = sessions.withColumn("last", last_session_id).select(
        "device_id",
        col("dominant_category").alias("category"),
        count("*").over(category_window).alias("session_count"),
        sequence(
            "session_id", coalesce(lead("session_id").over(category_window) - 1, "last")
        ).alias("known"),
    )
    frequent_categories = running_counts.dropna(subset="category").filter(
        col("session_count") >= min_sessions
    )
    snapshots = frequent_categories.withColumn("known", explode("known")).join(
        cutoffs.distinct(), cutoffs.columns, "left_semi"
    )
    total_catalog_sessions = F.sum("session_count").over(
        Window.partitionBy(*cutoffs.columns)
    )
    return snapshots.withColumn(
        "historical_affinity", col("session_count") / total_catalog_sessions
    )


def replay_recommendations(
    forecast_log: DataFrame,
    sessions: DataFrame,
    min_sessions: int = 3,
    inactivity_minutes: float = 15,
) -> DataFrame:
    """Backtest recommendations using only the sessions known to be closed when each forecast was issued.

    Returns the ``rank`` of the actual next category and its baseline ``habit_rank`` without the forecast. Each
    is 0 if the category was not a candidate, and null if the device had no catalog entries yet.
    """
    previous_end = lag("session_end").over(
        Window.partitionBy("device_id").orderBy("session_id")
    )
    matched_forecasts = with_next_session(
        get_served_forecasts(forecast_log, ["issued_at", "model_version"]),
        sessions.select(
            "device_id",
            "session_start",
            "session_id",
            "dominant_category",
            previous_end.alias("after"),
        ),
    )
    # Only the session immediately before the target could still have been open when the forecast was issued.
    is_previous_closed = unix_micros("issued_at") - unix_micros(
        "target.after"
    ) > threshold_micros(inactivity_minutes)
    forecasts_with_cutoff = matched_forecasts.withColumn(
        "known", col("target.session_id") - when(is_previous_closed, 1).otherwise(2)
    )
    join_keys = ["device_id", "known"]
    affinities = _habits(
        _build_point_in_time_catalogs(
            sessions, forecasts_with_cutoff.select(*join_keys), min_sessions
        ),
        join_keys,
    )
    return join_lookup(forecasts_with_cutoff, affinities, join_keys, "left").selectExpr(
        "forecast_id",
        "model_version",
        f"array_position({_CANDIDATES_BY_SCORE_SQL}.category, target.dominant_category) AS rank",
        f"array_position({_CATEGORIES_BY_FREQUENCY_SQL}.category, target.dominant_category) AS habit_rank",
    )
