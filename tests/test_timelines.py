"""Test alignment, sessionization and features against hand-computed values and brute-force references."""

from __future__ import annotations

import re
from datetime import timedelta
from statistics import median

import pytest

from tabtrail.errors import DataValidationError, SettingError
from tabtrail.operators import session_summary
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.features import events_from_feeds, session_features
from tabtrail.operators.nearest import align_nearest, has_any_match
from tabtrail.operators.outcomes import with_next_session
from tabtrail.operators.sequences import behavior_sequences
from tabtrail.operators.sessions import compute_session_bounds, sessionize
from tabtrail.sources import schemas
from tabtrail.sources.scratch import materialize
from tabtrail.sources.site_list import site_lookup
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows
from tests.fleet import at


def events(spark, *rows):
    """Build a DataFrame of page views for one device from (seconds, domain) pairs."""
    views = [(n, 1, at(time), domain, n + 1) for n, (time, domain) in enumerate(rows)]
    return create_local_dataframe(spark, views, schemas.EVENTS)


def samples(spark, *rows):
    """Build a DataFrame of memory samples from (seconds, used_mb) pairs, for the same device as `events`."""
    readings = [
        (n, 1, at(time), 1000.0, used, 1000.0 - used, used / 10)
        for n, (time, used) in enumerate(rows)
    ]
    return create_local_dataframe(spark, readings, schemas.SAMPLES)


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_align_nearest_applies_tolerance_and_tie_breaking(spark):
    events_df = events(
        spark, *[(time, None) for time in (100, 200, 300, 400, 500, 899)]
    )
    readings = [
        (98, 1.0),
        (102, 2.0),
        (200, 3.0),
        (200, 4.0),
        (301, 5.0),
        (301, 6.0),
        (405, 7.0),
        (494.999999, 8.0),
    ]
    aligned_df = align_nearest(events_df, samples(spark, *readings, (901, 9.0)))
    assert [row.used_mb for row in aligned_df.orderBy("event_id").collect()] == [
        1.0,
        4.0,
        5.0,
        7.0,
        None,
        9.0,
    ]


@pytest.mark.parametrize("tolerance", [0.5, 5, 2_000])
def test_alignment_matches_brute_force(fleet, tolerance):
    samples_by_device = {}
    for sample in fleet.samples.collect():
        samples_by_device.setdefault(sample.device_id, []).append(
            (sample.sample_time, sample.sample_id)
        )

    def find_nearest_sample(device, time):
        candidates = [
            (
                abs(sample_time - time),
                sample_time,
                -sample_id if sample_time <= time else sample_id,
                sample_id,
            )
            for sample_time, sample_id in samples_by_device.get(device, [])
        ]
        return (
            min(candidates)[-1]
            if candidates and min(candidates)[0] <= timedelta(seconds=tolerance)
            else None
        )

    expected = [
        (row.event_id, find_nearest_sample(row.device_id, row.event_time))
        for row in fleet.history.collect()
    ]
    aligned_df = align_nearest(fleet.history, fleet.samples, tolerance, ["sample_id"])
    assert_rows(aligned_df.select("event_id", "sample_id"), expected)


def test_has_any_match_finds_match_on_last_event(spark):
    events_df = events(spark, *[(time * 100, None) for time in range(400)]).coalesce(1)
    assert has_any_match(events_df, samples(spark, (39_905, 1.0)))
    assert not has_any_match(events_df, samples(spark, (39_906, 1.0)))


def test_has_any_match_skips_remaining_sample_partitions_after_first_match(spark):
    time_expr = f"if(id < 10, timestamp_seconds({at(0).timestamp():.0f} + id), raise_error('read too far'))"
    samples_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS sample_id", "id % 2 AS device_id", f"{time_expr} AS sample_time"
    )
    assert has_any_match(events(spark, (0, None)), samples_df)


def test_gap_equal_to_inactivity_threshold_does_not_start_new_session(spark):
    events_df = events(spark, (1_800.000001, None), (900, None), (0, None), (0, None))
    sessionized_df = sessionize(events_df).select(
        "event_id", "session_id", "session_event_index", "session_start", "gap_seconds"
    )
    expected = [(2, 1, 0, at(0), None), (3, 1, 1, at(0), 0.0), (1, 1, 2, at(0), 900.0)]
    assert_rows(sessionized_df, [*expected, (0, 2, 0, at(1_800.000001), 900.000001)])


@pytest.mark.parametrize("minutes", [0.5, 15, 300])
def test_sessions_match_brute_force(fleet, minutes):
    expected = []
    for device, time in sorted(
        fleet.history.select("device_id", "event_time").collect()
    ):
        same_device = bool(expected) and expected[-1][0] == device
        if same_device and time - expected[-1][3] <= timedelta(minutes=minutes):
            expected[-1][3:] = time, expected[-1][4] + 1
        else:
            expected.append(
                [device, expected[-1][1] + 1 if same_device else 1, time, time, 1]
            )
    assert_rows(compute_session_bounds(fleet.history, minutes), expected)
    sessionized_df = sessionize(fleet.history, minutes)
    assert_rows(
        sessionized_df.groupBy(
            "device_id", "session_id", "session_start", "session_end"
        ).count(),
        expected,
    )


def test_session_features_match_hand_computed_values(spark):
    events_df = events(
        spark,
        (0, "a.example"),
        (60, "a.example"),
        (180, "b.example"),
        (600, None),
        (9_000, None),
    )
    lookup_df = create_local_dataframe(
        spark, [("a.example", "Work"), ("b.example", "News")], schemas.SITE_LIST
    )
    features_df = session_features(
        events_from_feeds(
            events_df, samples(spark, (1, 200.0), (180, 400.0)), Categorizer(lookup_df)
        )
    )
    assert features_df.dtypes == [
        (column.name, column.dataType.simpleString())
        for column in schemas.SESSION_FEATURES
    ]
    multi_event_session = (
        *(1, 1, at(0), at(600), 0, 0, False, "Night", 1 / 6, False),
        *(600, 4, 2, 3, "Work", 10, 200.0, 300.0, 400.0, 700.0, 30.0, 40.0),
        *(0.25, 2, 0.5, 0.5, 0.4, 200.0, 120.0, 420.0, 1.5, 0.9182958340544896, 0.5, 2),
    )
    single_event_session = (
        *(1, 2, at(9_000), at(9_000), 2, 0, False, "Night", 0.0, False),
        *(0, 1, 0, 1, "Uncategorized", 5, *[None] * 6),
        *(0.0, None, None, 1.0, *[0.0] * 7, 0),
    )
    assert_rows(features_df, [multi_event_session, single_event_session])


def make_sessions(spark, gaps_by_device):
    """Build one session per device with the given gaps between consecutive events."""
    rows = [
        (device, 1, index, gap, "a.example", "Work")
        for device, gaps in gaps_by_device.items()
        for index, gap in enumerate([None, *gaps])
    ]
    base_schema = (
        "device_id long, session_id long, session_event_index long, gap_seconds double"
    )
    return create_local_dataframe(
        spark, rows, f"{base_schema}, domain string, category string"
    )


def test_long_sessions_have_exact_median_gaps(spark):
    gaps_by_device = {
        1: [n * 37 % 3_001 / 64 for n in range(3_001)],
        2: [n * 37 % 3_001 / 64 for n in range(3_000)],
        3: [0.0, 800.0] * 700,
        4: [0.0] * 1_500 + [3.0] * 10,
        5: [0.000001, 2.5, 2.5, 900.0] * 300,
        None: [n / 8 for n in range(1_023)],
    }
    summaries_df = session_summary.summarize_sessions(
        make_sessions(spark, gaps_by_device), {}
    )
    median_gaps = dict(summaries_df.select("device_id", "median_gap").collect())
    assert median_gaps == {
        device: median(gaps) for device, gaps in gaps_by_device.items()
    }


def test_long_session_collects_only_gaps_near_median(spark):
    session_df = make_sessions(spark, {1: [n / 1_000 for n in range(10_000)]})
    blocks_df = session_summary._aggregate_blocks(
        session_df, {}, session_summary.BLOCK_EVENTS
    )
    gap_counts = (
        session_summary._count_values_across_blocks(blocks_df, {})
        .filter("kind = 'gap'")
        .collect()
    )
    assert sum(row.n for row in gap_counts) == 10_000
    assert len(gap_counts) < 500


@pytest.mark.parametrize(("length", "windows"), [(1, 6), (3, 4), (6, 1), (7, 0)])
def test_windows_of_any_length_skip_incomplete_sessions(spark, fleet, length, windows):
    hourly_times = [hour * 3_600 for hour in range(8)]
    events_df = events(spark, *[(time, "news.example") for time in hourly_times])
    samples_df = samples(
        spark, *[(time, 500.0) for time in hourly_times if time != hourly_times[1]]
    )
    features_df = session_features(
        events_from_feeds(events_df, samples_df, fleet.categorizer)
    )
    complete_session_ids = [1, 3, 4, 5, 6, 7, 8]
    expected = [
        (n, complete_session_ids[n : n + length], complete_session_ids[n + length])
        for n in range(windows)
    ]
    sequences_df = behavior_sequences(features_df, length)
    assert_rows(
        sequences_df.select("sequence_id", "session_ids", "target_session_id"), expected
    )


def test_next_session_starts_strictly_later_even_within_one_time_bucket(spark):
    session_rows = [(1, at(time), time) for time in (60, 200, 90_000)]
    sessions_df = create_local_dataframe(
        spark, session_rows, "device_id long, session_start timestamp, s int"
    )
    forecast_rows = [(time, 1, at(time)) for time in (-5_000, 59, 60, 200, 90_000)]
    forecasts_df = create_local_dataframe(
        spark, forecast_rows, "forecast_id long, device_id long, issued_at timestamp"
    )
    matched_df = with_next_session(forecasts_df, sessions_df).select(
        "forecast_id", "target.s"
    )
    assert_rows(matched_df, [(-5_000, 60), (59, 60), (60, 200), (200, 90_000)])


def test_categorizer_uses_nearest_parent_domain_and_matches_single_labels_exactly(
    spark, fleet
):
    expected = {
        "WWW.News.Example:8080": ("News", "exact"),
        "a.b.news.example": ("News", "parent"),
        "x.jobs.social.example": ("Work", "parent"),
        "example": ("Bare Label", "exact"),
        "other.example": ("Uncategorized", "exact"),
        **dict.fromkeys(
            ["xnews.example", "news.example.", "both.example", " ", None],
            ("Uncategorized", None),
        ),
    }
    matched_df = fleet.categorizer.match(
        events(spark, *[(0, domain) for domain in expected])
    )
    assert {
        row.domain: (row.category, row.match_kind) for row in matched_df.collect()
    } == expected


@pytest.mark.usefixtures("tiny_lanes")
def test_shuffle_and_broadcast_lookups_give_same_categories(fleet):
    shuffle_categorizer = Categorizer(
        site_lookup(fleet.site_list), max_broadcast_sites=3
    )
    assert_rows(
        shuffle_categorizer.match(fleet.history), fleet.categorizer.match(fleet.history)
    )


def test_empty_lookup_leaves_events_uncategorized(spark):
    categorized_df = Categorizer(
        create_local_dataframe(spark, [], schemas.SITE_LIST)
    ).categorize(events(spark, (0, "a.example")))
    assert categorized_df.first().category == "Uncategorized"


def test_invalid_parameters_and_missing_columns_fail_before_any_job(fleet):
    with pytest.raises(SettingError, match="tolerance"):
        align_nearest(fleet.history, fleet.samples, 0)
    with pytest.raises(SettingError, match="inactivity"):
        sessionize(fleet.history, -1)
    with pytest.raises(DataValidationError, match="used_mb"):
        align_nearest(fleet.history, fleet.samples.drop("used_mb"))
    with pytest.raises(DataValidationError, match="session_id"):
        session_features(fleet.history)


def test_alignment_shuffles_once_and_categorization_adds_no_shuffle(fleet, capsys):
    plan = capture_plan(fleet.categorizer.categorize(fleet.aligned), capsys)
    (partition_keys,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert "device_id" in partition_keys and "_cell" in partition_keys


def test_features_scan_samples_once_and_prune_url_and_title_columns(
    fleet, capsys, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(capture_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(session_summary, "materialize", capture_plan_and_materialize)
    features_df = session_features(
        events_from_feeds(fleet.history, fleet.samples, fleet.categorizer)
    )
    plan = "".join([*plans, capture_plan(features_df, capsys)])
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("sample_id" in columns for columns in scans) == 1
    assert not any("url" in columns or "title" in columns for columns in scans)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
