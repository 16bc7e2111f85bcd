"""Tests that compare every query expressible in SQL with its reference SQL."""

from __future__ import annotations

import pytest

from tabtrail.queries import (
    activity,
    distributions,
    ingestion,
    memory,
    outcomes,
    preparation,
    quality,
    recommendations,
    runs,
    segments,
    sequences,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.history_collect: ingestion.COLLECTED_HISTORY_SQL,
    ingestion.ram_log_quality: ingestion.LOG_QUALITY_SQL,
    ingestion.ram_log_quarantine: ingestion.QUARANTINED_LINES_SQL,
    ingestion.domain_map_duplicates: ingestion.REPEATED_DOMAINS_SQL,
    ingestion.url_privacy_scrub: ingestion.SHAREABLE_HISTORY_SQL,
    preparation.browser_ram_align: preparation.ALIGNED_EVENTS_SQL,
    preparation.categorize_events: preparation.CATEGORIZED_EVENTS_SQL,
    preparation.sessionize_events: preparation.SESSIONIZED_EVENTS_SQL,
    preparation.sessionize_single_timeline: preparation.SINGLE_TIMELINE_SQL,
    preparation.session_temporal_features: preparation.TEMPORAL_FEATURES_SQL,
    preparation.session_core_features: preparation.CORE_FEATURES_SQL,
    preparation.session_behavior_features: preparation.BEHAVIOR_FEATURES_SQL,
    preparation.session_features_build: preparation.SESSION_FEATURES_SQL,
    quality.feed_overlap_check: quality.FEED_OVERLAP_SQL,
    quality.ram_match_rate: quality.MATCH_RATE_SQL,
    quality.mapping_coverage: quality.MAPPING_COVERAGE_SQL,
    quality.unmapped_domains: quality.UNMAPPED_DOMAINS_SQL,
    quality.history_quality_report: quality.HISTORY_QUALITY_SQL,
    quality.feature_matrix_audit: quality.FEATURE_AUDIT_SQL,
    activity.hourly_activity: activity.HOURLY_ACTIVITY_SQL,
    activity.weekday_activity: activity.WEEKDAY_ACTIVITY_SQL,
    activity.daily_activity: activity.DAILY_ACTIVITY_SQL,
    activity.session_start_heatmap: activity.SESSION_START_HEATMAP_SQL,
    activity.top_domains: activity.TOP_DOMAINS_SQL,
    activity.top_urls: activity.TOP_URLS_SQL,
    activity.url_repeat_stats: activity.URL_REPEATS_SQL,
    activity.category_share: activity.CATEGORY_SHARE_SQL,
    activity.category_by_hour: activity.CATEGORY_BY_HOUR_SQL,
    activity.category_transitions: activity.CATEGORY_TRANSITIONS_SQL,
    activity.approx_frequent_urls: activity.FREQUENT_URLS_SQL,
    distributions.session_threshold_sweep: distributions.THRESHOLD_SWEEP_SQL,
    distributions.session_describe: distributions.SESSION_STATISTICS_SQL,
    distributions.session_size_distribution: distributions.SESSION_SIZES_SQL,
    distributions.session_duration_histogram: distributions.DURATION_HISTOGRAM_SQL,
    distributions.event_gap_histogram: distributions.GAP_HISTOGRAM_SQL,
    distributions.largest_gaps: distributions.LARGEST_GAPS_SQL,
    memory.suspicious_ram_events: memory.SUSPICIOUS_READINGS_SQL,
    memory.ram_by_category: memory.USAGE_BY_CATEGORY_SQL,
    memory.ram_by_hour: memory.USAGE_BY_HOUR_SQL,
    memory.device_hourly_load: memory.HOURLY_LOAD_SQL,
    memory.activity_ram_correlation: memory.ACTIVITY_CORRELATION_SQL,
    memory.event_describe: memory.EVENT_STATISTICS_SQL,
    memory.ram_usage_histogram: memory.USAGE_HISTOGRAM_SQL,
    memory.ram_iqr_outliers: memory.USAGE_OUTLIERS_SQL,
    memory.ram_box_stats: memory.USAGE_BOX_STATS_SQL,
    memory.ram_time_series: memory.MEMORY_CURVE_SQL,
    segments.standardize_features: segments.STANDARDIZED_SQL,
    segments.segment_assign: segments.ASSIGNED_SEGMENTS_SQL,
    segments.device_silhouette: segments.DEVICE_SILHOUETTES_SQL,
    segments.segment_profile: segments.SEGMENT_PROFILE_SQL,
    segments.segment_drivers: segments.DISTINGUISHING_FEATURES_SQL,
    segments.segment_zscores: segments.PROFILE_ZSCORES_SQL,
    sequences.behavior_sequences_build: sequences.SEQUENCES_SQL,
    sequences.chrono_split: sequences.CHRONOLOGICAL_SPLIT_SQL,
    sequences.sequence_scaler: sequences.TRAINING_SCALING_SQL,
    sequences.target_vocabulary: sequences.TARGET_VOCABULARY_SQL,
    sequences.forecast_baselines: sequences.NAIVE_BASELINES_SQL,
    sequences.latest_windows: sequences.LATEST_WINDOWS_SQL,
    sequences.category_feature_profiles: sequences.CATEGORY_PROFILES_SQL,
    outcomes.forecast_outcomes: outcomes.OUTCOMES_SQL,
    outcomes.forecast_metrics: outcomes.MODEL_METRICS_SQL,
    outcomes.accuracy_by_category: outcomes.ACCURACY_BY_CATEGORY_SQL,
    outcomes.forecast_confidence_histogram: outcomes.CONFIDENCE_HISTOGRAM_SQL,
    recommendations.category_catalog: recommendations.CATALOG_SQL,
    recommendations.category_recommendations: recommendations.RECOMMENDATIONS_SQL,
    recommendations.recommendation_score_by_rank: recommendations.SCORE_BY_RANK_SQL,
    recommendations.recommendation_score_histogram: recommendations.SCORE_HISTOGRAM_SQL,
    recommendations.recommendation_summary: recommendations.RECOMMENDATION_SUMMARY_SQL,
    recommendations.advice_cards: recommendations.ADVICE_CARDS_SQL,
    recommendations.dominant_site_advice: recommendations.DOMINANT_SITES_SQL,
    runs.exports_to_gold_resume: runs.EXPORT_FEATURES_SQL,
    runs.dashboard_kpis: runs.HEADLINE_METRICS_SQL,
    memory.fleet_activity_ram_correlation: memory.FLEET_CORRELATION_SQL,
    recommendations.forecast_category_distribution: recommendations.FORECAST_CATEGORIES_SQL,
    recommendations.recommendation_backtest: recommendations.HIT_RATES_SQL,
    runs.eda_summary: runs.HISTORY_OVERVIEW_SQL,
}

REPRESENTATIVE_QUERIES = [
    ingestion.history_collect,
    ingestion.ram_log_quality,
    preparation.browser_ram_align,
    preparation.session_features_build,
    segments.segment_profile,
    sequences.behavior_sequences_build,
    recommendations.category_recommendations,
    recommendations.recommendation_backtest,
    runs.eda_summary,
]

SKEW_SPLIT_QUERIES = [
    preparation.sessionize_single_timeline,
    preparation.session_features_build,
    activity.category_transitions,
    memory.ram_box_stats,
    outcomes.forecast_outcomes,
    recommendations.recommendation_score_by_rank,
]


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=_name)
def test_matches_sql_on_edge_cases(spark, fleet_dir, query):
    assert_matches_sql(query(spark, fleet_dir), SQL_BY_QUERY[query], fleet_dir)


@pytest.mark.parametrize("query", REPRESENTATIVE_QUERIES, ids=_name)
def test_matches_sql_on_provided_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.usefixtures("tiny_lanes")
@pytest.mark.parametrize("query", SKEW_SPLIT_QUERIES, ids=_name)
def test_matches_sql_with_skew_splitting(spark, fleet_dir, query):
    assert_matches_sql(query(spark, fleet_dir), SQL_BY_QUERY[query], fleet_dir)
