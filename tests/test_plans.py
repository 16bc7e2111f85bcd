"""Tests for persisted pipeline stages, their validation and end-to-end runs."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros

from tabtrail import cli
from tabtrail.config import (
    ForecastSettings,
    Locations,
    RunConfig,
    SegmentSettings,
    Settings,
    load_config,
)
from tabtrail.errors import (
    DataValidationError,
    MissingInputError,
    ModelError,
    SettingError,
)
from tabtrail.models.segments import SegmentModel
from tabtrail.operators.recommend import build_category_catalog, recommend
from tabtrail.operators.sessions import sessionize
from tabtrail.operators.skew import SkewSplits
from tabtrail.plans import batch, dashboard, ingest, preparation, resume
from tabtrail.plans import lake as datasets
from tabtrail.plans.dashboard import compute_headline_metrics
from tabtrail.plans.lake import Lake
from tabtrail.plans.recommending import recommendation_stage
from tabtrail.plans.scoring import run_scoring
from tabtrail.plans.screening import quarantine_incomplete_sessions
from tabtrail.plans.segmentation import profile_stage
from tabtrail.queries.ingestion import SITE_LOOKUP_SQL
from tabtrail.queries.preparation import SESSION_FEATURES_SQL
from tabtrail.queries.runs import fleet_scoring_run, full_batch_run
from tabtrail.queries.segments import ASSIGNED_SEGMENTS_SQL
from tabtrail.queries.sequences import SEQUENCES_SQL, SPLIT_SEQUENCES_SQL
from tabtrail.reports.segments import PROFILE_COLUMNS
from tabtrail.sources.history import collect_history
from tabtrail.sources.schemas import (
    COLLECTED_HISTORY,
    EVENTS,
    MEMORY_COLUMNS,
    RAM_LOG,
    SAMPLES,
    SITE_LIST,
)
from tabtrail.sources.tables import is_write_complete, create_local_dataframe
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.fleet import at

FAST_SETTINGS = Settings(
    segments=SegmentSettings(max_clusters=3, starts=2),
    forecast=ForecastSettings(hidden_size=8, epochs=2),
)

FAST_SETTINGS_TOML = """
[segments]
max_clusters = 3
starts = 2
[forecast]
architecture = "lstm"
hidden_size = 8
epochs = 2
[tuning]
trials = 2
epochs = 1
search_space = { dropout = [0.0, 0.5], hidden_size = [4, 8] }
"""


def shift_timestamps(df, column: str, seconds: int):
    return df.withColumn(
        column, timestamp_micros(unix_micros(column) + seconds * 10**6)
    )


def get_times_in_stored_order(df, time_column: str) -> list[float]:
    rows = df.orderBy("_metadata.file_name", "_metadata.row_index").collect()
    return [row[time_column].timestamp() - at(0).timestamp() for row in rows]


def test_empty_exports_produce_empty_history(lake, fleet):
    history = ingest.ingest_history(
        lake, collect_history(fleet.visits.limit(0), fleet.urls.limit(0))
    )
    assert (history.columns, history.count()) == (COLLECTED_HISTORY.names, 0)


def test_ingest_memory_log_sorts_by_time_and_quarantines_invalid_lines(lake, fleet):
    readings = ingest.ingest_memory_log(lake, fleet.memory_log())
    times = [
        row.sample_time
        for row in readings.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()
    ]
    invalid_count = lake.read(datasets.RAM_QUARANTINE).count()
    assert times == sorted(times)
    assert lake.metrics["memory_log"] == {
        "lines": len(times) + invalid_count,
        "invalid_lines": invalid_count,
    }
    with pytest.raises(DataValidationError, match=f"{invalid_count} invalid lines"):
        ingest.ingest_memory_log(lake, fleet.memory_log(), strict=True)
    with pytest.raises(DataValidationError, match="empty"):
        ingest.ingest_memory_log(lake, fleet.memory_log().limit(0))
    assert lake.read(datasets.RAM_USAGE).count() == len(times)


@pytest.mark.parametrize(("valid", "invalid"), [(2, 2), (2, 0), (0, 2)])
def test_readings_and_quarantine_writes_use_partition_pruning(
    lake, monkeypatch, capsys, valid, invalid
):
    plans, original_write = {}, lake.write

    def capture_plan_and_write(dataset, df):
        df.explain("formatted")
        plans[dataset] = capsys.readouterr().out
        return original_write(dataset, df)

    monkeypatch.setattr(lake, "write", capture_plan_and_write)
    # Synthetic log lines: copies of one valid line and one all-null line.
    lines = [(1, 1, "2024-01-01 00:00:00", "8", "4", "4", "50")] * valid + [
        (None,) * len(RAM_LOG)
    ] * invalid
    readings = ingest.ingest_memory_log(
        lake, create_local_dataframe(lake.spark, lines, RAM_LOG)
    )
    assert (readings.count(), lake.read(datasets.RAM_QUARANTINE).count()) == (
        valid,
        invalid,
    )
    for dataset in (datasets.RAM_USAGE, datasets.RAM_QUARANTINE):
        assert any(
            line.startswith("PartitionFilters") and "is_valid" in line
            for line in plans[dataset].splitlines()
        )


def test_site_list_without_duplicates_passes_strict_validation(spark, lake):
    sites = create_local_dataframe(
        spark, [("news.example", "News"), (None, "Work"), (None, None)], SITE_LIST
    )
    assert_rows(
        ingest.ingest_site_list(lake, sites, strict=True), [("news.example", "News")]
    )
    assert lake.metrics["site_list"] == {"repeated_domains": 0, "rejected_domains": 0}


def test_ingest_site_list_reports_rejected_domains(lake, fleet, fleet_dir):
    assert_matches_sql(
        ingest.ingest_site_list(lake, fleet.site_list), SITE_LOOKUP_SQL, fleet_dir
    )
    assert_rows(
        lake.read(datasets.REPEATED_DOMAINS),
        [("both.example", 2, 2, True), ("news.example", 2, 1, False)],
    )
    with pytest.raises(DataValidationError, match="repeats 2 domains"):
        ingest.ingest_site_list(lake, fleet.site_list, strict=True)
    with pytest.raises(DataValidationError, match="empty"):
        ingest.ingest_site_list(lake, fleet.site_list.limit(0))


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda samples: samples.limit(0), "is empty"),
        (lambda samples: samples.drop("sample_time"), "lacks the columns sample_time"),
        (
            lambda df: df.withColumn(
                "sample_time", expr("if(device_id = 8, NULL, sample_time)")
            ),
            "1 rows without",
        ),
        (
            lambda samples: shift_timestamps(
                samples, "sample_time", 100 * 365 * 86_400
            ),
            "do not overlap",
        ),
        (
            lambda samples: samples.withColumn("device_id", lit(404)),
            "no page view has a memory sample",
        ),
    ],
)
def test_invalid_feeds_are_rejected_before_writing(
    spark, lake, fleet, spoil, complaint
):
    with pytest.raises(DataValidationError, match=complaint):
        preparation.align_stage(lake, fleet.history, spoil(fleet.samples))
    assert not is_write_complete(spark, lake.path(datasets.ALIGNED))


def test_failed_validation_leaves_stored_features_unchanged(lake, fleet):
    features = fleet.stored_features
    preparation.store_features(lake, features)
    for invalid_df in (features.union(features), features.limit(0)):
        with pytest.raises(DataValidationError):
            preparation.store_features(lake, invalid_df)
        assert_rows(lake.read(datasets.SILVER_FEATURES), features)


@pytest.mark.usefixtures("tiny_lanes")
def test_skewed_alignment_limits_scans_per_feed(spark, lake):
    n_rows = 2_000
    rows_read = {
        feed: spark.sparkContext.accumulator(0) for feed in ("event", "sample")
    }

    def make_feed(name):
        counter = rows_read[name]

        def count_rows(batches):
            for record_batch in batches:
                counter.add(record_batch.num_rows)
                yield record_batch

        columns = [
            f"id AS {name}_id",
            "1L AS device_id",
            f"timestamp_seconds(60) AS {name}_time",
        ]
        df = spark.range(0, n_rows, 1, 4).selectExpr(
            *columns, *(f"1D AS {column}" for column in MEMORY_COLUMNS)
        )
        return df.mapInArrow(count_rows, df.schema)

    assert (
        preparation.align_stage(
            lake, make_feed("event").drop(*MEMORY_COLUMNS), make_feed("sample")
        ).count()
        == n_rows
    )
    assert all(
        2 * n_rows < counter.value <= 3.25 * n_rows for counter in rows_read.values()
    )


@pytest.mark.usefixtures("tiny_lanes")
@pytest.mark.parametrize(("minutes", "searches"), [(15, 0), (5, 1)])
def test_sessionization_reuses_alignment_skew_splits_when_compatible(
    lake, fleet, monkeypatch, minutes, searches
):
    sort_orders, original_find = [], SkewSplits.find

    def spy_find(df, keys, order):
        sort_orders.append(order)
        return original_find(df, keys, order)

    events = [
        (i, 1, at(i // 2 + 400 * (i // 60)), "news.example", 1) for i in range(120)
    ]
    feeds = create_local_dataframe(lake.spark, events, EVENTS), create_local_dataframe(
        lake.spark, [(1, 1, at(0), *[1.0] * 4)], SAMPLES
    )
    expected = sessionize(feeds[0], minutes)
    monkeypatch.setattr(SkewSplits, "find", spy_find)
    batch.build_features(
        lake, *feeds, fleet.site_list, Settings(inactivity_minutes=minutes)
    )
    assert sort_orders.count(["event_time", "event_id"]) == searches
    assert_rows(lake.read(datasets.SESSIONS).select(*expected.columns), expected)


def test_manifest_includes_empty_tables_and_excludes_null_devices_from_counts(
    spark, lake
):
    devices = create_local_dataframe(
        spark, [(1,), (1,), (2,), (None,)], "device_id bigint"
    )
    lake.write(datasets.HISTORY, devices)
    lake.write(datasets.ALIGNED, devices.limit(0))
    assert_rows(
        batch.build_manifest(lake),
        [("raw", "history", 3, 2), ("silver", "aligned", 0, 0)],
    )


def test_stages_record_metrics_and_write_in_time_order(spark, lake, fleet):
    sites = ["news.example", "m.news.example", "unlisted.example", "code.example"]
    times = [(2, 0), (2, 60), (2, 5_000), (1, 100)]
    events = [
        (i, device, at(time), sites[i], 1) for i, (device, time) in enumerate(times)
    ]
    samples = create_local_dataframe(
        spark, [(1, 2, at(62), 8.0, 4.0, 4.0, 50.0)], SAMPLES
    )
    gold = batch.build_features(
        lake,
        create_local_dataframe(spark, events, EVENTS),
        samples,
        fleet.site_list,
        Settings(),
    )
    assert get_times_in_stored_order(gold, "session_start") == [0, 100, 5_000]
    assert lake.metrics["align"] == {"events": 4, "matched": 1, "match_rate": 0.25}
    coverage = lake.metrics["categorize"]
    assert [
        coverage[name]
        for name in ("exact_matches", "parent_matches", "coverage_percent")
    ] == [2, 1, 75.0]
    assert sorted(lake.metrics["sessions"].values()) == pytest.approx([0, 4 / 3, 2, 3])
    assert lake.runs().where("stage = 'align'").first().metrics["match_rate"] == "0.25"

    times = get_times_in_stored_order(
        ingest.ingest_history(lake, fleet.exported_history), "event_time"
    )
    assert times == sorted(times)


def test_recommendation_stage_records_skipped_forecasts_and_scores(spark, lake):
    sessions = create_local_dataframe(
        spark,
        [(1, "News")] * 9 + [(1, "Work")] * 3,
        "device_id long, dominant_category string",
    )
    rows = [(1, 1, "Work"), (1, 1, "Work"), (1, 2, None), (2, 3, "News")]
    forecasts = create_local_dataframe(
        spark, rows, "device_id long, forecast_id long, predicted_category string"
    )
    recommendation_stage(lake, forecasts, sessions, "forecast_id")
    metrics = lake.metrics["recommendations"]
    assert (
        metrics["forecasts"],
        metrics["skipped_forecasts"],
        metrics["mean_score_by_rank"],
    ) == (3, 2, {1: 1.25, 2: 0.75})
    assert [entry["recommendation_count"] for entry in metrics["score_histogram"]] == [
        1,
        *[0] * 18,
        1,
    ]
    assert_rows(lake.read(datasets.ROWS_BY_FORECAST), [("Work", 2, 1, 1.0)])


def test_profile_csv_is_sorted_and_rounded(spark, lake):
    labelled = spark.range(3).selectExpr(
        "if(id = 0, 7, 2) AS segment_id", "'News' AS dominant_category", "id"
    )
    profile_stage(
        lake, labelled.withColumns(dict.fromkeys(PROFILE_COLUMNS, expr("(id + 1) / 7")))
    )
    (csv_path,) = Path(lake.path(datasets.SEGMENT_PROFILE)).glob("*.csv")
    assert [line.split(",")[:5] for line in csv_path.read_text().splitlines()] == [
        ["segment_id", "session_count", "share_pct", "dominant_category", "hour"],
        ["2", "2", "66.67", "News", "0.3571"],
        ["7", "1", "33.33", "News", "0.1429"],
    ]


def test_incomplete_sessions_are_quarantined_with_null_column_names(lake, fleet):
    complete = quarantine_incomplete_sessions(lake, fleet.stored_features)
    quarantined = lake.read(datasets.INCOMPLETE_SESSIONS)
    assert complete.count() + quarantined.count() == fleet.stored_features.count()
    session_without_domains = quarantined.where(
        "device_id = 9 AND session_id = 1"
    ).first()
    assert session_without_domains.null_columns.endswith(
        "max_domain_repeats, top_domain_share"
    )


def test_dashboard_treats_missing_and_corrupt_tables_as_empty(lake, fleet):
    assert_rows(compute_headline_metrics(lake), [(0, 0, 0, 0, None)])
    lake.write(datasets.CATEGORIZED, fleet.history.limit(3))
    lake.write(
        datasets.PREDICTIONS, fleet.history.selectExpr("true AS category_correct")
    )
    # Simulate a corrupt Parquet file alongside valid ones.
    Path(lake.path(datasets.PREDICTIONS), "part-99999.parquet").write_text(
        "not parquet at all"
    )
    assert_rows(compute_headline_metrics(lake), [(3, 0, 0, 0, None)])


def test_dashboard_propagates_unexpected_errors(lake, fleet, monkeypatch):
    lake.write(datasets.CATEGORIZED, fleet.history)
    failing_df = fleet.history.where("raise_error('made-up loss of a disk') IS NULL")
    monkeypatch.setattr(dashboard, "read_table", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="loss of a disk"):
        compute_headline_metrics(lake)


def test_cli_runs_tunes_and_forecasts(spark, fleet_dir, tmp_path, capsys):
    config_path = tmp_path / "run.toml"
    locations = f'[locations]\nroot = "{tmp_path}/lake"\ngold = "{tmp_path}/out"'
    config_path.write_text(
        f'input_dir = "{fleet_dir}"\n{locations}\n{FAST_SETTINGS_TOML}'
    )
    assert cli.main(["forecast", str(config_path)]) == 1
    for command in ("run", "tune", "forecast", "status"):
        assert cli.main([command, str(config_path)]) == 0
    assert "behavior_sequences" in capsys.readouterr().out

    lake = Lake(spark, load_config(str(config_path)).locations)
    assert is_write_complete(spark, f"{tmp_path}/out/latest_forecasts")
    assert_matches_sql(lake.read(datasets.FEATURES), SESSION_FEATURES_SQL, fleet_dir)
    assert_matches_sql(lake.read(datasets.SEQUENCES), SEQUENCES_SQL, fleet_dir)
    segments = lake.read(datasets.SEGMENTS)
    model = SegmentModel.from_table(lake.read(datasets.SEGMENT_MODEL))
    assert_rows(
        model.assign(segments.drop("segment_id", "distance_to_centroid")), segments
    )
    profile = spark.read.csv(
        lake.path(datasets.SEGMENT_PROFILE), header=True, inferSchema=True
    )
    assert profile.agg(F.sum("session_count")).first()[0] == segments.count()
    runs_by_stage = {row.stage: row for row in lake.runs().collect()}
    assert {"run", "align", "categorize", "sessions"} <= set(runs_by_stage)
    assert {"training", "tuning", "predictions", "recommendations"} <= set(
        runs_by_stage
    )
    assert set(json.loads(runs_by_stage["segments"].metrics["quality_by_k"])) == {
        "2",
        "3",
    }


def test_cli_lists_and_runs_queries(spark, fleet_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "weekday_activity" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "weekday_activity", fleet_dir, "--output", f"{tmp_path}/days"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 7


def test_example_config_matches_defaults(tmp_path):
    example_path = Path(__file__).parents[1] / "config.example.toml"
    settings = load_config(str(example_path)).settings
    search_space = {
        name: tuple(bounds) for name, bounds in settings.tuning.search_space.items()
    }
    assert (
        replace(settings, tuning=replace(settings.tuning, search_space=search_space))
        == Settings()
    )
    (tmp_path / "typo.toml").write_text(
        example_path.read_text().replace("top_k", "topk")
    )
    with pytest.raises(SettingError, match="topk"):
        load_config(f"{tmp_path}/typo.toml")


def test_full_run_recommends_for_every_held_out_session(spark, fleet, fleet_dir):
    result = full_batch_run(spark, fleet_dir)
    forecasts = result.select(
        "device_id", "target_session_id", "predicted_category"
    ).distinct()
    held_out_sql = f"SELECT device_id, target_session_id FROM ({SPLIT_SEQUENCES_SQL}) WHERE split_name = 'test'"
    assert_rows(
        forecasts.drop("predicted_category"), run_sql(held_out_sql, fleet_dir)[1]
    )
    assert_rows(
        result,
        recommend(
            forecasts,
            build_category_catalog(fleet.stored_features),
            "target_session_id",
        ),
    )


def test_scoring_covers_devices_with_enough_sessions_and_reports_skipped_devices(
    spark, fleet, fleet_dir
):
    result = fleet_scoring_run(spark, fleet_dir)
    forecasts = result.select(result.columns[:5]).distinct()
    latest_sql = f"""SELECT device_id, max(session_id), max_by(segment_id, session_id) FROM ({ASSIGNED_SEGMENTS_SQL})
        GROUP BY device_id HAVING count(*) >= 5"""
    assert_rows(
        forecasts.select("device_id", "last_session_id", "segment_id"),
        run_sql(latest_sql, fleet_dir)[1],
    )
    assert_rows(
        result,
        recommend(
            forecasts, build_category_catalog(fleet.stored_features), "last_session_id"
        ),
    )
    lake = Lake(
        spark,
        Locations.under(
            result.inputFiles()[0].split(f"/{datasets.RECOMMENDATIONS}")[0]
        ),
    )
    assert_rows(
        lake.read(datasets.SKIPPED_DEVICES),
        [(device, "too_few_sessions") for device in (-11, 7, 9, 10)],
    )


def test_scoring_without_models_writes_nothing(spark, fleet_dir, tmp_path):
    with pytest.raises(ModelError, match="missing"):
        run_scoring(spark, RunConfig(fleet_dir, Locations.under(str(tmp_path))))
    assert not list(tmp_path.iterdir())


def test_rerun_from_exports_reuses_converted_log_and_overwrites_other_tables(
    spark, fleet_dir, tmp_path
):
    dir_without_log = shutil.copytree(
        fleet_dir, tmp_path / "input", ignore=shutil.ignore_patterns("ram_log*")
    )
    config = RunConfig(fleet_dir, Locations.under(f"{tmp_path}/lake"), FAST_SETTINGS)
    partial_output_dir = Path(Lake(spark, config.locations).path(datasets.RAM_USAGE))
    partial_output_dir.mkdir(parents=True)
    shutil.copy(f"{fleet_dir}/ram_usage.parquet", partial_output_dir)
    with pytest.raises(MissingInputError, match="not written to its end"):
        Lake(spark, config.locations).read(datasets.RAM_USAGE)
    with pytest.raises(MissingInputError, match="ram_log"):
        batch.run_from_exports(spark, replace(config, input_dir=str(dir_without_log)))

    manifest = batch.build_manifest(batch.run_from_exports(spark, config)).collect()
    assert len(manifest) == 11 and all(row.row_count for row in manifest)
    assert_rows(
        batch.build_manifest(
            batch.run_from_exports(
                spark, replace(config, input_dir=str(dir_without_log))
            )
        ),
        manifest,
    )


def test_resume_rebuilds_only_incomplete_or_stale_datasets(
    spark, fleet, fleet_dir, tmp_path
):
    config = RunConfig(
        str(shutil.copytree(fleet_dir, tmp_path / "input")),
        Locations.under(f"{tmp_path}/lake"),
    )
    lake = Lake(spark, config.locations)
    session_datasets = [datasets.SESSIONS, datasets.SILVER_FEATURES, datasets.FEATURES]

    def run_and_list_rebuilt(config, **kwargs):
        return [
            stage.dataset
            for stage in resume.run_to_gold(spark, config, **kwargs)
            if not stage.was_skipped
        ]

    assert len(run_and_list_rebuilt(config, stop_after=datasets.CATEGORIZED)) == 5
    lake.write(datasets.SESSIONS, spark.range(3))
    assert run_and_list_rebuilt(config) == session_datasets
    assert (
        lake.read(datasets.FEATURES).agg(F.sum("event_count")).first()[0]
        == lake.read(datasets.HISTORY).count()
    )
    assert run_and_list_rebuilt(config) == []

    short_timeout_config = replace(config, settings=Settings(inactivity_minutes=5))
    assert run_and_list_rebuilt(short_timeout_config, stop_after=datasets.SESSIONS) == [
        datasets.SESSIONS
    ]
    fleet.site_list.limit(3).toPandas().to_parquet(
        tmp_path / "input" / "domain_category_map.parquet"
    )
    assert run_and_list_rebuilt(short_timeout_config) == [
        datasets.SITE_LOOKUP,
        datasets.CATEGORIZED,
        *session_datasets,
    ]
