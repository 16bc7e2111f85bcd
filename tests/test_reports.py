"""Tests for report edge cases and sketch error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabtrail.errors import SettingError
from tabtrail.operators import advice, quantiles, sequences
from tabtrail.operators.recommend import (
    FORECAST_REASON,
    AFFINITY_REASON,
    build_category_catalog,
    recommend,
)
from tabtrail.operators.tallies import histogram
from tabtrail.queries.activity import approx_distinct_counts
from tabtrail.queries.memory import approx_ram_quantiles
from tabtrail.reports import activity, forecasts, memory, quality, segments, sketches
from tabtrail.sources import schemas
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows, run_sql
from tests.fleet import at


def numbers(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def test_histogram_handles_constant_and_all_null_input(spark):
    aggregations = {"n": F.count("*")}
    expected_bins = [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]
    assert_rows(
        histogram(numbers(spark, 3.0, 3.0, None), col("x"), 2, **aggregations),
        expected_bins,
    )
    assert_rows(histogram(numbers(spark, None), col("x"), 2, **aggregations), [])


def test_describe_handles_single_value_and_empty_input(spark):
    assert_rows(
        quantiles.describe(numbers(spark, 2.0), {"x": "x"}),
        [("x", 1, 2.0, None, *[2.0] * 5)],
    )
    assert_rows(quantiles.describe(numbers(spark), {"x": "x"}), [("x", 0, *[None] * 7)])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = numbers(spark, -5.5, -5.0, 10.0, 12.0, 15.0, 18.0, 20.0, 35.0, 35.5, None)
    assert_rows(quantiles.iqr_outliers(df, "x"), [(-5.5, "low"), (35.5, "high")])
    assert_rows(quantiles.iqr_outliers(numbers(spark, None), "x"), [])


def test_correlation_is_null_for_constant_readings_despite_rounding_error(spark):
    readings = [
        (1, at(hour * 3_600), 0.1)
        for hour, event_count in enumerate([1, 3, 7])
        for _ in range(event_count)
    ]
    schema = "device_id long, event_time timestamp, usage_percent double"
    aligned = create_local_dataframe(spark, [*readings, (2, at(0), None)], schema)
    assert_rows(memory.activity_correlation(aligned), [(1, 3, None), (2, 0, None)])


def test_forecast_ranks_first_unless_tied_with_only_historical_category(spark):
    session_rows = (
        [(1, "Work")] * 3
        + [(2, "Work")] * 6
        + [(2, "News")] * 3
        + [(2, "Mail")] * 3
        + [(3, "Work")] * 2
    )
    catalog = build_category_catalog(
        create_local_dataframe(
            spark, session_rows, "device_id long, dominant_category string"
        )
    )
    forecast_rows = [(1, 1, "Games"), (2, 2, "Games"), (3, 3, "Work"), (4, 2, None)]
    forecast_df = create_local_dataframe(
        spark, forecast_rows, "id long, device_id long, predicted_category string"
    )
    ranked = recommend(forecast_df, catalog, "id", 3)
    expected = [
        (1, 1, "Work", 1.0, AFFINITY_REASON),
        (1, 2, "Games", 1.0, FORECAST_REASON),
        (2, 1, "Games", 1.0, FORECAST_REASON),
        (2, 2, "Work", 0.5, AFFINITY_REASON),
        (2, 3, "Mail", 0.25, AFFINITY_REASON),
    ]
    assert_rows(ranked.drop("device_id", "predicted_category"), expected)


def test_reports_return_zero_filled_rows_for_empty_input(spark):
    history = create_local_dataframe(spark, [], schemas.BROWSER_HISTORY)
    features = create_local_dataframe(spark, [], schemas.SESSION_FEATURES)
    assert_rows(activity.hourly_activity(history), [(hour, 0, 0) for hour in range(24)])
    assert_rows(sketches.distinct_counts(history), [("all", 0, 0, 0, 0)])
    assert_rows(quality.feature_audit(features).drop("feature"), [(0, 0, 0, True)] * 28)


def test_recommendation_summary_handles_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], schemas.RECOMMENDATIONS)
    assert_rows(forecasts.recommendation_summary(empty_df), [(0, 0, 0, None, None)])


@pytest.mark.parametrize(
    ("count", "sizes"), [(1, [1, 0, 0]), (3, [2, 0, 1]), (19, [15, 2, 2])]
)
def test_split_sizes_are_exact_and_ties_are_broken_by_device_id(spark, count, sizes):
    examples = create_local_dataframe(
        spark,
        [(at(i // 4), i - 9) for i in range(count)],
        "end_time timestamp, device_id long",
    )
    expected = [
        name
        for name, size in zip(sequences.SPLITS, sizes, strict=True)
        for _ in range(size)
    ]
    for split_func in (sequences.with_split, sequences.chronological_index):
        assert [
            row.split_name
            for row in split_func(examples).orderBy("device_id").collect()
        ] == expected


def test_split_percentages_must_leave_a_test_set(spark):
    with pytest.raises(SettingError):
        sequences.with_split(numbers(spark, 1.0), 90, 10)


@pytest.mark.parametrize("folder", ["data_dir", "fleet_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    _, exact_rows = run_sql(
        """SELECT coalesce(day::VARCHAR, 'all'), count(*),
            count(DISTINCT domain), count(DISTINCT url), count(DISTINCT title)
        FROM (SELECT *, make_timestamp(epoch_us(event_time))::DATE AS day FROM browser_history)
        GROUP BY ROLLUP (day)""",
        input_dir,
    )
    for estimate, exact in zip(
        sorted(approx_distinct_counts(spark, input_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


@pytest.mark.parametrize("folder", ["data_dir", "fleet_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    values = dict(
        run_sql(
            "SELECT device_id, list_sort(list(usage_percent)) FROM ram_usage GROUP BY 1",
            input_dir,
        )[1]
    )
    estimates = approx_ram_quantiles(spark, input_dir).collect()
    assert len(estimates) == 5 * len(values)
    for device, percentile, count, estimate in estimates:
        assert count == len(values[device]) and estimate in values[device]
        assert bisect_right(values[device], estimate) >= math.floor(
            (percentile / 100 - 0.005) * count
        )
        assert bisect_left(values[device], estimate) < math.ceil(
            (percentile / 100 + 0.005) * count
        )


def test_frequent_urls_are_detected_in_long_tailed_data(spark):
    url = "CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 501 = 1 AND id > 2000 THEN 'nearly' ELSE string(id) END AS url"
    assert_rows(
        sketches.frequent_urls(spark.range(0, 100_000, 1, 7).selectExpr(url)),
        [("just", 200, 100_000)],
    )


def test_advice_threshold_boundaries(spark):
    sessions = [
        (75.0, 21, "Social Media", 9),
        (75.01, 22, "News", 10),
        (None, 22, "Social Media", 0),
    ]
    schema = """device_id long, session_id long, session_start timestamp, max_usage_percent double, hour long,
        dominant_category string, category_switch_count long"""
    cards = advice.advice_cards(
        create_local_dataframe(
            spark, [(1, i, at(0), *row) for i, row in enumerate(sessions)], schema
        )
    )
    expected = [
        (1, "heavy_ram", "high", 75.01),
        (1, "task_fragmentation", "medium", 10.0),
    ]
    assert_rows(
        cards.drop("device_id", "session_start"),
        [*expected, (2, "late_night_social", "medium", 22.0)],
    )

    events = (
        [(1, "a.example")] * 3
        + [(1, None)] * 7
        + [(2, "a.example"), (2, "WWW.a.example")] * 2
        + [(2, None)] * 9
    )
    dominant = advice.dominant_sites(
        create_local_dataframe(spark, events, "device_id long, domain string")
    )
    assert_rows(dominant, [(2, "a.example", 4, 13, 4 / 13, "low")])


def test_distinguishing_features_and_zscores_match_known_values(spark):
    means = dict.fromkeys(segments.PROFILE_COLUMNS, lit(0.0)) | {
        "event_count": expr("24D + 48 * segment_id")
    }
    profile = (
        spark.range(2)
        .toDF("segment_id")
        .withColumns(means | {"hour": expr("6D - 2 * segment_id")})
    )
    expected = [
        (0, 1, "event_count", -24.0),
        (0, 2, "hour", 1.0),
        (1, 1, "event_count", 24.0),
        (1, 2, "hour", -1.0),
    ]
    assert_rows(segments.distinguishing_features(profile, 2), expected)
    scores = (
        segments.profile_zscores(profile)
        .filter("segment_id = 0")
        .select("mean_value", "z_score")
    )
    assert_rows(scores, [(24.0, 23 / math.sqrt(24))] + [(0.0, -1 / math.sqrt(24))] * 23)


def test_baselines_and_model_metrics_match_known_values(spark):
    targets = [
        ("train", "B"),
        ("train", "A"),
        ("validation", "B"),
        ("test", "B"),
        ("test", "B"),
        ("test", "A"),
    ]
    schema = (
        "device_id long, end_time timestamp, split_name string, target_category string"
    )
    examples = create_local_dataframe(
        spark, [(1, at(i), *target) for i, target in enumerate(targets)], schema
    )
    assert_rows(
        forecasts.naive_baselines(examples),
        [("majority", "A", 3, 1, 1 / 3), ("persistence", None, 2, 1, 0.5)],
    )

    prediction = dict(
        zip(schemas.SERVED_FEATURES, [13.0, 6.0, None, 10.0], strict=True)
    )
    forecast_rows = [
        (1, 1, at(0), "v", "A", 0.5, prediction),
        (2, 1, at(1), "v", "B", 0.5, None),
        (3, 1, at(5), "v", "A", 1, None),
    ]
    session = create_local_dataframe(
        spark,
        [(1, at(5), "A")],
        "device_id long, session_start timestamp, dominant_category string",
    )
    features = session.withColumns(dict.fromkeys(schemas.SERVED_FEATURES, lit(10.0)))
    metrics = forecasts.model_metrics(
        create_local_dataframe(spark, forecast_rows, schemas.FORECAST_LOG), features
    )
    assert_rows(metrics, [("v", 2, 0.5, 3, 25 / 3, math.sqrt(25 / 3), 7 / 3)])
