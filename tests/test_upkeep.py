"""Test that incremental and streaming jobs match batch results regardless of input batching, ordering or replay."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_seconds,
    unix_micros,
)

from tabtrail import cli
from tabtrail.config import Locations, RunConfig, Settings
from tabtrail.operators import changes as reach
from tabtrail.operators.nearest import align_nearest
from tabtrail.plans import deliveries, history_sync, incremental, recategorize
from tabtrail.plans.lake import FEATURES, Lake
from tabtrail.queries.ingestion import COLLECTED_HISTORY_SQL
from tabtrail.queries.preparation import CATEGORIZED_EVENTS_SQL, SESSION_FEATURES_SQL
from tabtrail.queries.recommendations import RECOMMENDATIONS_SQL
from tabtrail.sources import files, schemas
from tabtrail.sources.memory_log import parse_lines, get_valid_readings
from tabtrail.sources.site_list import site_lookup
from tabtrail.sources.store import Batch, Store
from tabtrail.sources.tables import CSV_OPTIONS, create_local_dataframe
from tabtrail.streaming import browsing, jobs, memory, recommendations
from tests.comparison import assert_matches_sql, assert_rows
from tests.fleet import SECONDS_PER_DAY, at


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, f"{tmp_path}/store")


def split_into_unordered_batches(rows, num_batches: int = 2):
    """Split rows into batches by hash to simulate out-of-order arrival."""
    return [
        rows.filter(pmod(F.hash(*rows.columns), lit(num_batches)) == bucket)
        for bucket in range(num_batches)
    ]


def counted(rows):
    """Return the same rows and an accumulator that counts how many of them Spark reads."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), counter


def make_feeds(spark, views=(), samples=()):
    """Build event and sample DataFrames from (id, device, seconds) tuples. A sample's ``used_mb`` equals its ID."""

    def with_timestamps(rows):
        return [
            (row_id, device_id, None if time is None else at(time))
            for row_id, device_id, time in rows
        ]

    return (
        create_local_dataframe(
            spark,
            [(*row, "news.example", 1) for row in with_timestamps(views)],
            schemas.EVENTS,
        ),
        create_local_dataframe(
            spark,
            [(*row, 8.0, float(row[0]), 4.0, 50.0) for row in with_timestamps(samples)],
            schemas.SAMPLES,
        ),
    )


@contextmanager
def unreadable(store, table, time):
    """Temporarily corrupt the table's day partition for ``time`` so that any read of it fails."""
    day = int(at(time).timestamp()) // SECONDS_PER_DAY
    backups = {
        file: file.read_bytes()
        for file in Path(store.root, table.name).glob(f"*/part={day}/*.parquet")
    }
    assert backups
    for file in backups:
        file.write_text("made unreadable for the test")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


@pytest.fixture
def write_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the latest write to each store table."""
    plans, original_write = {}, Batch.write

    def capture_plan_and_write(batch, table, rows, **options):
        rows.explain()
        plans[table.name] = capsys.readouterr().out
        return original_write(batch, table, rows, **options)

    monkeypatch.setattr(Batch, "write", capture_plan_and_write)
    return plans


def test_matching_broadcasts_only_bitmap_and_stays_exact_with_collisions(
    store, fleet, write_plans, monkeypatch
):
    monkeypatch.setattr(reach, "FILTER_WORDS", 4)
    first_batch = (
        split_into_unordered_batches(fleet.history)[0],
        split_into_unordered_batches(fleet.samples)[0],
    )
    store.apply("half", lambda batch: incremental.update_matches(batch, *first_batch))
    store.apply(
        "all",
        lambda batch: incremental.update_matches(batch, fleet.history, fleet.samples),
    )
    broadcast_joins = [
        line
        for plan in write_plans.values()
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("_word" in join for join in broadcast_joins)
    expected_df = align_nearest(
        fleet.history, fleet.samples, values=["sample_id", *schemas.MEMORY_COLUMNS]
    )
    assert_rows(
        store.read(incremental.MATCHES), expected_df.select(*schemas.MATCHES.names)
    )


def align_batch(store, batch_name, *feeds):
    store.apply(
        batch_name,
        lambda batch: incremental.update_matches(
            batch, *make_feeds(store.spark, *feeds)
        ),
    )
    return store.read(incremental.MATCHES).select("event_id", "sample_id")


def test_matching_searches_only_existing_events_and_prunes_sample_partitions(
    store, monkeypatch
):
    searched_event_ids = []

    def spy_within_cells(rows, *args):
        searched_event_ids.append({row.event_id for row in rows.collect()})
        return reach.within_cells(rows, *args)

    monkeypatch.setattr(incremental, "within_cells", spy_within_cells)
    align_batch(
        store,
        "first",
        [(1, 1, 2 * SECONDS_PER_DAY - 3)],
        [
            (1, 1, SECONDS_PER_DAY - 2),
            (2, 1, SECONDS_PER_DAY + 3_600),
            (3, 1, 2 * SECONDS_PER_DAY + 2),
        ],
    )
    with unreadable(store, incremental.SAMPLES, 0), unreadable(
        store, incremental.SAMPLES, 2 * SECONDS_PER_DAY
    ):
        align_batch(store, "by day", [(2, 1, SECONDS_PER_DAY + 3_601)])
    assert_rows(
        align_batch(store, "at midnight", [(3, 1, SECONDS_PER_DAY + 3)]),
        [(1, 3), (2, 2), (3, 1)],
    )
    assert searched_event_ids == [set(), {1}, {1, 2}]


def test_matching_deduplicates_and_skips_rows_with_null_device_or_timestamp(store):
    views = [(1, 1, 0), (1, 1, 0), (2, None, 0), (3, 1, None)]
    samples = [(1, 1, 4), (2, None, 0), (3, 1, None)]
    assert_rows(align_batch(store, "empty"), [])
    assert_rows(align_batch(store, "odd", views, samples), [(1, 1)])
    assert_rows(align_batch(store, "out of reach", [], [(4, 1, 3_600)]), [(1, 1)])
    assert_rows(align_batch(store, "nearer", views, [*samples, (5, 1, -1)]), [(1, 5)])


def test_new_rows_are_written_without_shuffle_and_saturated_filter_preserves_sessions(
    store, fleet, fleet_dir, write_plans, monkeypatch
):
    monkeypatch.setattr(reach, "FILTER_WORDS", 1)
    for batch_name, predicate in (("most", "% 50 <> 0"), ("late", "% 50 = 0")):
        feeds = fleet.history.filter(f"event_id {predicate}"), fleet.samples.filter(
            f"sample_id {predicate}"
        )
        incremental.sync_features(store, batch_name, *feeds, fleet.categorizer)
        assert "Exchange" not in write_plans["events"] + write_plans["samples"]
    assert_matches_sql(
        store.read(incremental.FEATURES), SESSION_FEATURES_SQL, fleet_dir
    )


def test_sync_features_reads_new_delivery_once_and_prunes_sample_partitions(
    spark, store, fleet
):
    samples = [
        (1, 1, SECONDS_PER_DAY - 2),
        (2, 1, SECONDS_PER_DAY + 3_600),
        (3, 1, 2 * SECONDS_PER_DAY + 2),
    ]
    incremental.sync_features(
        store,
        "samples",
        *make_feeds(spark, [(1, 1, 2 * SECONDS_PER_DAY - 3)], samples),
        fleet.categorizer,
    )
    feeds, counters = zip(
        *map(
            counted,
            make_feeds(
                spark, [(2, 1, SECONDS_PER_DAY + 3_601)], [(4, 2, SECONDS_PER_DAY + 60)]
            ),
        ),
        strict=True,
    )
    with unreadable(store, incremental.SAMPLES, 0), unreadable(
        store, incremental.SAMPLES, 2 * SECONDS_PER_DAY
    ):
        incremental.sync_features(store, "by day", *feeds, fleet.categorizer)
    assert [counter.value for counter in counters] == [1, 1]

    incremental.sync_features(
        store,
        "at midnight",
        *make_feeds(spark, [(3, 1, SECONDS_PER_DAY + 3)]),
        fleet.categorizer,
    )
    assert_rows(
        store.read(incremental.FEATURES).select("session_id", "max_used_mb"),
        [(1, 1.0), (2, 2.0), (3, 3.0)],
    )


def test_duplicate_null_and_empty_inputs_create_no_extra_sessions_or_orphan_files(
    spark, store, fleet
):
    views = [(1, 1, 0), (1, 1, 0), (2, None, 0), (3, 1, None)]
    samples = [(1, 1, 4), (2, None, 0), (3, 1, None)]
    for batch_name, rows in {
        "odd": (views, samples),
        "empty": (),
        "late": (views[:1], [(1, 1, 4), (4, 1, 1)]),
    }.items():
        incremental.sync_features(
            store, batch_name, *make_feeds(spark, *rows), fleet.categorizer
        )
    actual_df = store.read(incremental.FEATURES).select(
        "device_id", "session_id", "event_count", "max_used_mb"
    )
    # The view with a null timestamp consumes the first session ID.
    assert_rows(actual_df, [(1, 2, 1, 4.0)])
    for table, expected_count in ((incremental.EVENTS, 3), (incremental.SAMPLES, 4)):
        assert (
            spark.read.parquet(
                f"{store.root}/{table.name}", recursiveFileLookup=True
            ).count()
            == expected_count
        )


def test_rollback_of_compacting_write_preserves_existing_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tabtrail.sources.store.MERGE_AFTER", 2)
    (committed_df, _), (rolled_back_df, _) = make_feeds(spark, [(1, 1, 0)]), make_feeds(
        spark, [(2, 1, 60), (3, 1, SECONDS_PER_DAY)]
    )

    def write_and_roll_back(batch):
        _, rollback = batch.try_write(incremental.EVENTS, rolled_back_df)
        rollback()

    store.apply("kept", lambda batch: batch.write(incremental.EVENTS, committed_df))
    store.apply("taken back", write_and_roll_back)
    assert_rows(store.read(incremental.EVENTS), committed_df)
    assert len(list(Path(store.root, incremental.EVENTS.name).iterdir())) == 1


def test_sync_export_handles_out_of_order_and_duplicate_exports(
    store, fleet, fleet_dir
):
    exports = list(
        zip(
            split_into_unordered_batches(fleet.visits, 3),
            split_into_unordered_batches(fleet.urls, 3),
            strict=True,
        )
    )
    for index, export in enumerate([*exports, exports[0]]):
        assert history_sync.sync_export(store, f"export-{index}", *export)
    assert not history_sync.sync_export(store, "export-1", *exports[1])
    assert_matches_sql(
        store.read(history_sync.HISTORY), COLLECTED_HISTORY_SQL, fleet_dir
    )

    stored_df = store.spark.read.parquet(
        f"{store.root}/{history_sync.HISTORY.name}", recursiveFileLookup=True
    )
    versions_df = stored_df.groupBy("visit_id").agg(
        sort_array(collect_list(struct("_version", "_deleted")))
    )
    for _, changes in versions_df.collect():
        assert len({version for version, _ in changes}) == len(changes)
        assert not changes[0]["_deleted"]


def test_deduplicates_rows_redelivered_under_new_batch_name(store, fleet, fleet_dir):
    event_batches = split_into_unordered_batches(fleet.history, 3)
    sample_batches = split_into_unordered_batches(fleet.samples, 3)
    first_batch, overlapping_batch = (
        [
            batches[i].union(batches[i + 1])
            for batches in (event_batches, sample_batches)
        ]
        for i in (0, 1)
    )
    incremental.sync_features(store, "first", *first_batch, fleet.categorizer)
    files_before = set(store.read(incremental.FEATURES).inputFiles())
    assert incremental.sync_features(
        store, "first, renamed", *first_batch, fleet.categorizer
    )
    assert set(store.read(incremental.FEATURES).inputFiles()) == files_before
    incremental.sync_features(store, "half new", *overlapping_batch, fleet.categorizer)
    assert_matches_sql(
        store.read(incremental.FEATURES), SESSION_FEATURES_SQL, fleet_dir
    )


def test_sync_features_reads_only_affected_partitions_and_overlapping_sessions(
    spark, store, fleet
):
    def sync_views(batch_name, views):
        rows = [
            (time * 10 + device_id, device_id, at(time), "news.example", 1)
            for device_id, time in views
        ]
        feeds = create_local_dataframe(
            spark, rows, schemas.EVENTS
        ), create_local_dataframe(spark, [], schemas.SAMPLES)
        incremental.sync_features(store, batch_name, *feeds, fleet.categorizer)

    long_session_views = [
        (3, time) for time in range(26 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY, 600)
    ]
    sync_views(
        "thirty days",
        [(1, day * SECONDS_PER_DAY + 3_600) for day in range(30)]
        + [(2, 0), (2, SECONDS_PER_DAY)]
        + long_session_views,
    )
    cutoff_day = int(at(25 * SECONDS_PER_DAY).timestamp()) // SECONDS_PER_DAY
    partition_files = [
        *Path(store.root).glob("events/*/*/*.parquet"),
        *Path(store.root).glob("session_features/*/*/*.parquet"),
    ]
    backups = {
        file: file.read_bytes()
        for file in partition_files
        if int(file.parent.name.removeprefix("part=")) < cutoff_day
    }
    assert len(backups) == 2 * 25
    for file in backups:
        file.write_text("made unreadable for the test")
    sync_views(
        "one day",
        [
            (1, 30 * SECONDS_PER_DAY + 3_600),
            (2, 30 * SECONDS_PER_DAY),
            (3, 30 * SECONDS_PER_DAY),
        ],
    )
    for file, content in backups.items():
        file.write_bytes(content)

    latest_df = store.read(incremental.FEATURES).filter(
        col("session_end") >= at(30 * SECONDS_PER_DAY)
    )
    assert_rows(
        latest_df.select("device_id", "session_id", "event_count"),
        [(1, 31, 1), (2, 3, 1), (3, 1, 577)],
    )


def test_incremental_features_match_full_build(store, fleet, fleet_dir):
    event_batches = split_into_unordered_batches(fleet.history)
    sample_batches = split_into_unordered_batches(fleet.samples)
    batches = [
        (event_batches[0], sample_batches[0]),
        (event_batches[1], sample_batches[0].limit(0)),
        (event_batches[1].limit(0), sample_batches[1]),
    ]
    for index, feeds in enumerate(batches):
        incremental.sync_features(store, f"delivery-{index}", *feeds, fleet.categorizer)
    assert not incremental.sync_features(
        store, "delivery-0", *batches[0], fleet.categorizer
    )
    assert_matches_sql(
        store.read(incremental.FEATURES), SESSION_FEATURES_SQL, fleet_dir
    )


def test_late_event_merges_and_renumbers_sessions_without_rewriting_other_rows(
    spark, store, fleet
):
    def sync_views(batch_name, *views):
        rows = [
            (time * 10 + device_id, device_id, at(time), "news.example", 1)
            for device_id, time in views
        ]
        feeds = create_local_dataframe(
            spark, rows, schemas.EVENTS
        ), create_local_dataframe(spark, [], schemas.SAMPLES)
        incremental.sync_features(store, batch_name, *feeds, fleet.categorizer)
        return store.read(incremental.FEATURES)

    before_df = sync_views(
        "on time", (1, 0), (1, 5_000), (1, 6_800), (1, 20_000), (2, 0)
    )
    after_df = sync_views("late", (1, 5_900))
    expected = [
        (1, 1, at(0), 1),
        (1, 2, at(5_000), 3),
        (1, 3, at(20_000), 1),
        (2, 1, at(0), 1),
    ]
    assert_rows(
        after_df.select("device_id", "session_id", "session_start", "event_count"),
        expected,
    )
    rewritten_df = spark.read.parquet(
        *set(after_df.inputFiles()) - set(before_df.inputFiles())
    )
    assert_rows(
        rewritten_df.select("device_id", "session_start"),
        [(1, at(time)) for time in (5_000, 6_800, 20_000)],
    )


def test_lookup_update_rewrites_only_affected_events(store, fleet, fleet_dir):
    lookup_df = site_lookup(fleet.site_list)
    recategorize.add_events(
        store,
        "history",
        fleet.history,
        lookup_df.filter("domain NOT LIKE '%jobs.social.example'"),
    )
    report_df = recategorize.apply_lookup(store, "jobs", lookup_df)
    expected_changes = [
        ("jobs.social.example", "Social Media", "Work"),
        ("x.deep.jobs.social.example", "Social Media", "social media"),
    ]
    assert_rows(
        report_df.select("domain", "old_category", "new_category").distinct(),
        expected_changes,
    )
    assert_rows(recategorize.apply_lookup(store, "jobs", lookup_df), report_df)
    assert_rows(recategorize.apply_lookup(store, "jobs again", lookup_df), [])
    assert_matches_sql(
        store.read(recategorize.EVENTS), CATEGORIZED_EVENTS_SQL, fleet_dir
    )


@pytest.fixture
def config(tmp_path, fleet) -> RunConfig:
    fleet.site_list.write.parquet(f"{tmp_path}/input/domain_category_map.parquet")
    return RunConfig(
        f"{tmp_path}/input",
        Locations.under(f"{tmp_path}/lake"),
        Settings(multiline_logs=True),
    )


@pytest.fixture
def stream(spark, config, monkeypatch):
    """Run a streaming job after each input batch. The first run fails just after its commit to force a replay."""
    original_publish = files.publish_json

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    def run_job(job_name: str, **batches_by_table: list) -> Store:
        for index, batch_dfs in enumerate(zip(*batches_by_table.values(), strict=True)):
            for table, df in zip(batches_by_table, batch_dfs, strict=True):
                file_format = "csv" if table == "ram_log" else "parquet"
                df.write.save(
                    str(Path(config.input_dir, f"{table}.{file_format}")),
                    file_format,
                    "append",
                    **CSV_OPTIONS,
                )
            if index == 0:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(files, "publish_json", publish_then_fail)
                    jobs.start_job(spark, config, job_name).awaitTermination()
            jobs.start_job(spark, config, job_name).awaitTermination()
        return Lake(spark, config.locations).store(job_name)

    return run_job


def test_cli_applies_deliveries_and_processes_backlog(
    spark, config, fleet, fleet_dir, tmp_path
):
    config_path = tmp_path / "run.toml"
    lake = Lake(spark, config.locations)
    config_path.write_text(
        f'input_dir = "{config.input_dir}"\n[locations]\nroot = "{tmp_path}/lake"'
    )
    for command in ("sync-history", "sync-features", "sync-features"):
        assert cli.main([command, str(config_path), fleet_dir]) == 0
    assert_rows(
        lake.store(deliveries.HISTORY_STORE).read(history_sync.HISTORY),
        fleet.exported_history,
    )
    assert_rows(
        lake.store(deliveries.FEATURE_STORE).read(incremental.FEATURES),
        fleet.stored_features,
    )

    fleet.history.repartition(2).write.parquet(
        f"{config.input_dir}/browser_history.parquet"
    )
    assert (
        cli.main(["stream", "activity", str(config_path), "--files-per-batch", "1"])
        == 0
    )
    activity_store = lake.store("activity")
    assert activity_store.is_done("micro-batch-1")
    assert (
        activity_store.read(browsing.ACTIVITY).agg(F.sum("event_count")).first()[0]
        == fleet.history.count()
    )


def test_streaming_ingests_each_log_line_exactly_once(stream, fleet):
    lines_df = fleet.memory_log()
    store = stream("logs", ram_log=split_into_unordered_batches(lines_df))
    assert_rows(store.read(memory.READINGS), get_valid_readings(parse_lines(lines_df)))
    assert (
        store.read(memory.READINGS).count() + store.read(memory.QUARANTINE).count()
        == lines_df.count()
    )


def test_streaming_deduplication_keeps_first_row_per_view(stream, fleet, fleet_dir):
    is_early = col("received_at") < at(8 * 86_400)
    store = stream(
        "dedupe",
        browser_history=[
            fleet.history.filter(is_early),
            fleet.history.filter(~is_early),
        ],
    )
    expected_sql = "SELECT DISTINCT ON (device_id, event_time, url) * FROM browser_history ORDER BY received_at, event_id"
    assert_matches_sql(store.read(browsing.VIEWS), expected_sql, fleet_dir)


def test_streaming_alignment_matches_batch_alignment(stream, fleet):
    store = stream(
        "align",
        browser_history=split_into_unordered_batches(fleet.history),
        ram_usage=split_into_unordered_batches(fleet.samples),
    )
    expected_df = align_nearest(
        fleet.history, fleet.samples, values=["sample_id", *schemas.MEMORY_COLUMNS]
    )
    assert_rows(
        store.read(incremental.MATCHES), expected_df.select(*schemas.MATCHES.names)
    )


def test_streaming_sessions_match_batch_sessions(stream, fleet):
    store = stream(
        "sessions", browser_history=split_into_unordered_batches(fleet.history, 3)
    )
    assert_rows(
        store.read(browsing.SESSIONS),
        fleet.stored_features.select(*schemas.LIVE_SESSIONS.names),
    )


def test_late_views_are_counted_in_their_event_time_hour(stream, fleet):
    store = stream(
        "activity", browser_history=split_into_unordered_batches(fleet.history)
    )
    hour = timestamp_seconds(floor(unix_micros("event_time") / 3.6e9) * 3_600)
    assert_rows(
        store.read(browsing.ACTIVITY),
        fleet.categorized.groupBy(hour, "category").count(),
    )


def test_late_samples_raise_and_update_alerts(stream, fleet, fleet_dir):
    expected_sql = """
        SELECT device_id, to_timestamp(floor(epoch_us(sample_time) / 3e8) * 300) AS window_start,
            count(*) AS sample_count,
            count(*) FILTER (usage_percent > 75) AS heavy_samples, max(usage_percent) AS max_usage_percent,
            avg(used_mb) AS avg_used_mb
        FROM ram_usage GROUP BY 1, 2 HAVING heavy_samples > 0"""
    assert_matches_sql(
        stream("alerts", ram_usage=split_into_unordered_batches(fleet.samples)).read(
            memory.ALERTS
        ),
        expected_sql,
        fleet_dir,
    )


def test_redelivered_forecast_adds_no_duplicate_recommendations(
    spark, stream, config, fleet, fleet_dir
):
    Lake(spark, config.locations).write(FEATURES, fleet.stored_features)
    store = stream(
        "recommendations",
        forecast_log=[
            split_into_unordered_batches(fleet.forecast_log)[0],
            fleet.forecast_log,
        ],
    )
    assert_matches_sql(
        store.read(recommendations.RECOMMENDATIONS), RECOMMENDATIONS_SQL, fleet_dir
    )
