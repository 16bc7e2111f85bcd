"""Queries for category recommendations and rule-based advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtrail.operators import advice
from tabtrail.operators.recommend import (
    FORECAST_REASON,
    AFFINITY_REASON,
    replay_recommendations,
)
from tabtrail.plans.lake import Lake
from tabtrail.plans.recommending import recommendation_stage
from tabtrail.queries.distributions import HISTOGRAM_SQL
from tabtrail.queries.frames import QueryContext
from tabtrail.queries.ingestion import NORMALIZED_DOMAIN_SQL
from tabtrail.queries.outcomes import OUTCOMES_SQL, SERVED_FORECASTS_SQL
from tabtrail.queries.preparation import DOMINANT_CATEGORIES_SQL, SESSION_FEATURES_SQL
from tabtrail.reports import forecasts
from tabtrail.sources.scratch import materialize


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's catalog of frequent categories, with their historical affinity."""
    return QueryContext(spark, data_dir).catalog


CATALOG_SQL = f"""
SELECT device_id, dominant_category AS category, count(*) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS historical_affinity
FROM ({DOMINANT_CATEGORIES_SQL}) GROUP BY device_id, dominant_category HAVING count(*) >= 3
"""


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five categories per served forecast, combining the prediction with the device's affinities."""
    ctx = QueryContext(spark, data_dir)
    return recommendation_stage(
        Lake.scratch(spark), ctx.forecast_log, ctx.categorized_sessions, "forecast_id"
    )


RECOMMENDATIONS_SQL = f"""
WITH habits AS (
    SELECT forecast_id, device_id, predicted_category, category, session_count, historical_affinity
    FROM ({SERVED_FORECASTS_SQL}) JOIN ({CATALOG_SQL}) USING (device_id)
), scored AS (
    SELECT forecast_id, device_id, predicted_category, category, max(session_count) AS sessions,
        max(historical_affinity) + (category = predicted_category)::INT AS score
    FROM (FROM habits UNION ALL SELECT forecast_id, device_id, predicted_category, predicted_category, 0, 0 FROM habits)
    GROUP BY forecast_id, device_id, predicted_category, category
)
SELECT forecast_id, device_id, predicted_category,
    row_number() OVER (PARTITION BY forecast_id ORDER BY score DESC, sessions DESC, category)::INT
        AS recommendation_rank,
    category AS recommended_category, score,
    if(category = predicted_category, '{FORECAST_REASON}', '{AFFINITY_REASON}') AS reason
FROM scored QUALIFY recommendation_rank <= 5
"""


def recommendation_score_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommendation count and mean score per rank."""
    return forecasts.score_by_rank(QueryContext(spark, data_dir).recommendations)


SCORE_BY_RANK_SQL = f"""
SELECT recommendation_rank, count(*) AS recommendation_count, avg(score) AS mean_score,
    count(*) FILTER (recommended_category = predicted_category) AS forecast_matches
FROM ({RECOMMENDATIONS_SQL}) GROUP BY recommendation_rank
"""


def recommendation_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram with 20 equal-width bins to show how much forecasts outweigh historical affinity."""
    return forecasts.score_histogram(QueryContext(spark, data_dir).recommendations)


SCORE_HISTOGRAM_SQL = HISTOGRAM_SQL.format(
    values=f"SELECT score AS x FROM ({RECOMMENDATIONS_SQL})",
    bins=20,
    counts="count(x) AS recommendation_count",
)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recommendations: row, forecast and category counts, and the share of forecast-based rows."""
    return forecasts.recommendation_summary(
        QueryContext(spark, data_dir).recommendations
    )


RECOMMENDATION_SUMMARY_SQL = f"""
SELECT count(*) AS total_recommendations, count(DISTINCT forecast_id) AS forecast_count,
    count(DISTINCT recommended_category) AS category_count, max(recommendation_rank) AS max_rank,
    round_even(1000 * count(*) FILTER (reason ILIKE '%forecast%') / nullif(count(*), 0), 0) / 1000
        AS forecast_reason_share
FROM ({RECOMMENDATIONS_SQL})
"""


def forecast_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of recommendations and their source forecasts by predicted category."""
    return forecasts.rows_by_forecast(QueryContext(spark, data_dir).recommendations)


FORECAST_CATEGORIES_SQL = f"""
SELECT predicted_category, count(*) AS recommendation_count, count(DISTINCT forecast_id) AS forecast_count,
    forecast_count / sum(forecast_count) OVER () AS forecast_share
FROM ({RECOMMENDATIONS_SQL}) GROUP BY predicted_category
"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommender on point-in-time affinities and compare it with an affinity-only baseline."""
    ctx = QueryContext(spark, data_dir)
    return forecasts.hit_rates(
        replay_recommendations(ctx.forecast_log, materialize(ctx.categorized_sessions))
    )


HIT_RATES_SQL = f"""
WITH asked AS (SELECT o.*, issued_at FROM ({OUTCOMES_SQL}) o JOIN ({SERVED_FORECASTS_SQL}) USING (forecast_id)),
habits AS (
    SELECT forecast_id, dominant_category AS category, count(*) AS n, n / sum(n) OVER (PARTITION BY forecast_id) AS part
    FROM asked JOIN ({SESSION_FEATURES_SQL}) USING (device_id)
    WHERE epoch_us(issued_at) - epoch_us(session_end) > 900e6 GROUP BY forecast_id, category HAVING n >= 3
), candidates AS (
    SELECT forecast_id, category, max(n) AS n, max(part) AS part FROM (
        FROM habits
        UNION ALL SELECT forecast_id, predicted_category, 0, 0 FROM asked SEMI JOIN habits USING (forecast_id)
    ) GROUP BY forecast_id, category
), hits AS (
    SELECT forecast_id, row_number() OVER (
            PARTITION BY forecast_id ORDER BY part + (category = predicted_category)::INT DESC, n DESC, category
        ) AS place,
        if(n > 0, row_number() OVER (PARTITION BY forecast_id ORDER BY n DESC, category), NULL) AS habit_place
    FROM candidates JOIN asked USING (forecast_id) QUALIFY category = actual_category
)
SELECT model_version, k::INT AS top_k, count(*) FILTER (is_scored) AS scored_count,
    count(*) - scored_count AS skipped_count,
    count(*) FILTER (place <= k) AS hit_count, count(*) FILTER (habit_place <= k) AS habit_hit_count,
    hit_count / nullif(scored_count, 0) AS hit_rate, habit_hit_count / nullif(scored_count, 0) AS habit_hit_rate
FROM (SELECT *, forecast_id IN (SELECT forecast_id FROM habits) AS is_scored, unnest(range(1, 6)) AS k FROM asked)
LEFT JOIN hits USING (forecast_id) GROUP BY model_version, k
"""


def advice_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate advice for sessions with high memory usage, late-night social browsing or frequent category switches."""
    return advice.advice_cards(QueryContext(spark, data_dir).features)


ADVICE_CARDS_SQL = f"""
WITH sessions AS ({SESSION_FEATURES_SQL})
SELECT device_id, session_id, 'heavy_ram' AS advice, 'high' AS severity, session_start, max_usage_percent AS evidence
FROM sessions WHERE max_usage_percent > 75
UNION ALL SELECT device_id, session_id, 'late_night_social', 'medium', session_start, hour
FROM sessions WHERE hour IN (22, 23) AND dominant_category = 'Social Media'
UNION ALL SELECT device_id, session_id, 'task_fragmentation', 'medium', session_start, category_switch_count
FROM sessions WHERE category_switch_count >= 10
"""


def dominant_site_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate advice when a single site accounts for more than 30% of a device's page views."""
    return advice.dominant_sites(QueryContext(spark, data_dir).history)


DOMINANT_SITES_SQL = f"""
SELECT device_id, site AS domain, count(*) AS event_count, total_events,
    count(*) / total_events AS share, 'low' AS severity
FROM (
    SELECT device_id, {NORMALIZED_DOMAIN_SQL} AS site, count(*) OVER (PARTITION BY device_id) AS total_events
    FROM browser_history
) WHERE site IS NOT NULL GROUP BY device_id, site, total_events HAVING 10 * count(*) > 3 * total_events
"""
