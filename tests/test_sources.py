"""Test the source readers, scratch storage and the table store."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabtrail.errors import (
    DataValidationError,
    MissingInputError,
    SettingError,
    TabtrailError,
)
from tabtrail.functions.times import BROWSER_EPOCH_OFFSET
from tabtrail.plans.ingest import ingest_uploads
from tabtrail.plans.lake import UPLOAD_QUARANTINE
from tabtrail.sources import files, schemas, scratch, store
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.memory_log import (
    parse_lines,
    get_quarantined_lines,
    read_memory_log,
    get_valid_readings,
)
from tabtrail.sources.site_list import site_lookup
from tabtrail.sources.store import Store, Table
from tabtrail.sources.tables import (
    read_table,
    create_local_dataframe,
    write_csv,
    write_table,
)
from tabtrail.streaming import memory
from tabtrail.streaming.runner import read_memory_log_stream
from tests.comparison import assert_rows
from tests.fleet import SECONDS_PER_DAY, at


def test_read_table_reports_missing_table_missing_column_and_wrong_type(
    spark, fleet, tmp_path
):
    with pytest.raises(MissingInputError, match="browser_history"):
        read_table(
            spark, f"{tmp_path}/browser_history.parquet", schemas.BROWSER_HISTORY
        )
    fleet.history.drop("title").write.parquet(f"{tmp_path}/short")
    with pytest.raises(DataValidationError, match="lacks the columns title"):
        read_table(spark, f"{tmp_path}/short", schemas.BROWSER_HISTORY)
    fleet.history.withColumn("event_time", lit("yesterday")).write.parquet(
        f"{tmp_path}/text"
    )
    with pytest.raises(DataValidationError, match="event_time as string"):
        read_table(spark, f"{tmp_path}/text", schemas.BROWSER_HISTORY)


def test_read_table_accepts_narrower_types_timestamp_ntz_and_extra_columns(
    spark, tmp_path
):
    query = "SELECT 'x' AS extra, 1 AS id, TIMESTAMP_NTZ '2025-03-03 00:00:05' AS time, float(0.5) AS share"
    spark.sql(query).write.parquet(f"{tmp_path}/table")
    schema = StructType.fromDDL("id bigint, time timestamp, share double")
    assert_rows(read_table(spark, f"{tmp_path}/table", schema), [(1, at(5), 0.5, "x")])


def test_write_table_skips_dictionary_encoding_for_timestamps_and_doubles_and_restores_conf(
    spark, tmp_path
):
    rows = [(at(n % 2 + 0.000001), 0.5, [[0.5]], "x", 7) for n in range(100)]
    schema = "time timestamp, share double, vectors array<array<double>>, name string, device_id long"
    df = create_local_dataframe(spark, rows, schema).coalesce(1)
    with scratch.session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "INT96"
    ):
        assert_rows(write_table(df, str(tmp_path / "table")), rows)
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    (file,) = (tmp_path / "table").glob("*.parquet")
    columns = map(pq.read_metadata(file).row_group(0).column, range(5))
    layout = [(column.physical_type, column.has_dictionary_page) for column in columns]
    assert layout == [
        ("INT64", False),
        ("DOUBLE", False),
        ("DOUBLE", False),
        ("BYTE_ARRAY", True),
        ("INT64", True),
    ]


def test_site_list_round_trips_through_csv(spark, fleet, tmp_path):
    write_csv(
        fleet.site_list.select("category", "domain"),
        f"{tmp_path}/domain_category_map.csv",
    )
    assert_rows(
        site_lookup(Inputs(spark, tmp_path).site_list), site_lookup(fleet.site_list)
    )


def test_every_log_line_is_either_parsed_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "device_id,line_id,sample_time,total_mb,used_mb,available_mb,usage_percent",
        "1,1, 2025-03-03 00:00:01 ,8,4,4,50",
        "1,2,2025-03-03 00:00:02,8,4",
        "1,3,2025-03-03 00:00:03,8,4,5,3,5,56",
        "1,x,2025-03-03 00:00:04,8,4,4,50",
        '1,5,"2025-03-03 00:00:05,8,4,4,50',
        "1,6,2025-03-03 00:00:06,8,4,4,-7",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    parsed_df = parse_lines(read_memory_log(spark, f"{tmp_path}/log.csv"))
    assert_rows(
        get_valid_readings(parsed_df),
        [(1, 1, at(1), 8.0, 4.0, 4.0, 50.0), (6, 1, at(6), 8.0, 4.0, 4.0, -7.0)],
    )
    quarantined_df = get_quarantined_lines(parsed_df).select(
        "line_id", "malformed_line"
    )
    assert_rows(
        quarantined_df, [("2", lines[2]), ("3", lines[3]), ("x", None), ("5", lines[5])]
    )


def test_log_line_ids_are_stable_as_files_arrive_in_batch_and_streaming(
    spark, tmp_path
):
    def add_log_and_read_all(device: int, *lines: str) -> list:
        (log_dir / f"device_id={device}").mkdir(parents=True)
        header = "total_mb,timestamp,used_mb,available_mb,usage_percent"
        (log_dir / f"device_id={device}/log.csv").write_text(
            "\r\n".join([header, *lines, ""])
        )
        return get_valid_readings(
            parse_lines(read_memory_log(spark, str(log_dir)))
        ).collect()

    log_dir = tmp_path / "logs"
    line = "8,2025-03-03 00:00:01,4,4,50"
    initial_readings = add_log_and_read_all(1, line)
    readings = add_log_and_read_all(2, line, line + ",made-up surplus field", line)
    assert_rows(
        [row[1:] for row in readings],
        [(device, at(1), 8.0, 4.0, 4.0, 50.0) for device in (1, 2, 2)],
    )
    assert len({row.line_id for row in readings}) == 3 and set(initial_readings) < set(
        readings
    )

    stream_store = Store(spark, f"{tmp_path}/store")
    memory.ingest_logs(
        read_memory_log_stream(spark, str(log_dir)), stream_store
    ).awaitTermination()
    assert_rows(stream_store.read(memory.READINGS), readings)
    assert stream_store.read(memory.QUARANTINE).count() == 1


def test_read_memory_log_reports_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_memory_log(spark, f"{tmp_path}/log.csv")
    (tmp_path / "log.csv").write_text(
        "line_id,device_id,sample_time,total_mb,available_mb,usage_percent\n"
    )
    with pytest.raises(DataValidationError, match="used_mb"):
        read_memory_log(spark, f"{tmp_path}/log.csv")


def test_input_present_as_both_csv_and_parquet_is_rejected(spark, tmp_path):
    for file_format in ("csv", "parquet"):
        (tmp_path / f"ram_log.{file_format}").mkdir()
    with pytest.raises(DataValidationError, match="both as CSV and as Parquet"):
        Inputs(spark, tmp_path).memory_log()


def _make_history_database(
    title: str | None, visits: list[tuple[int, int, float | None]], extra_sql: str = ""
) -> bytes:
    with closing(sqlite3.connect(":memory:", isolation_level=None)) as conn:
        conn.execute("PRAGMA page_size = 1024")
        conn.execute("CREATE TABLE urls (title, id, url, visit_count)")
        conn.execute("CREATE TABLE visits (id, url, visit_time)")
        conn.executemany(
            "INSERT INTO urls VALUES (?, ?, ?, 3)",
            [(title, 1, "https://A.example/x"), ("", 2, None)],
        )
        for visit_id, url_id, seconds in visits:
            visit_time = (
                2**63 - 1
                if seconds is None
                else int(at(seconds).timestamp()) * 10**6 + BROWSER_EPOCH_OFFSET
            )
            conn.execute(
                "INSERT INTO visits VALUES (?, ?, ?)", (visit_id, url_id, visit_time)
            )
        conn.execute(extra_sql)
        return conn.serialize()


def test_ingest_deduplicates_visits_by_latest_upload_and_quarantines_invalid_files(
    spark, lake
):
    old_db = _make_history_database("old", [(1, 1, 10), (2, 1, 20), (3, 1, 30)])
    new_db = _make_history_database(
        None, [(2, 1, 20), (1, 1, 25), (3, 2, 30), (4, 9, 40), (5, 1, None)]
    )
    uploads = [
        (9, 1, at(1), old_db),
        (8, 1, at(2), _make_history_database("tied", [(2, 1, 20)])),
        (10, 1, at(2), new_db),
    ]
    uploads += [
        (1, 2, at(1), _make_history_database("other", [(1, 1, 10)])),
        (2, 3, at(1), _make_history_database("unused", [])),
    ]
    # Synthetic invalid uploads.
    invalid_files = [
        None,
        b"",
        b"<html>502</html>",
        old_db[:-100],
        old_db[:1024],
        old_db[:50],
        old_db[:1024] + bytes(2048),
    ]
    invalid_files += [
        _make_history_database("", [(7, 1, 70)], ddl)
        for ddl in ("DROP TABLE urls", "ALTER TABLE urls DROP title")
    ]
    uploads += [
        (100 + index, 1, at(3), content) for index, content in enumerate(invalid_files)
    ]

    history_df = ingest_uploads(
        lake, create_local_dataframe(spark, uploads, schemas.HISTORY_UPLOADS)
    )
    visits = [
        (1, 1, 10, "old"),
        (1, 2, 20, None),
        (1, 1, 25, None),
        (1, 3, 30, "old"),
        (2, 1, 10, "other"),
    ]
    url = "https://A.example/x"
    assert_rows(
        history_df,
        [(*ids, at(time), url, title, "A.example", 3) for *ids, time, title in visits],
    )
    quarantined_df = lake.read(UPLOAD_QUARANTINE).filter("reason <> ''").drop("reason")
    assert_rows(
        quarantined_df, [(100 + index, 1) for index in range(len(invalid_files))]
    )
    empty_df = ingest_uploads(
        lake, create_local_dataframe(spark, [], schemas.HISTORY_UPLOADS)
    )
    assert (empty_df.columns, empty_df.count()) == (history_df.columns, 0)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_file = scratch.materialize(spark.range(1)).inputFiles()[0]
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(1)).inputFiles()[0]
        assert files.exists(spark, scoped_file)
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


@pytest.fixture
def notes(spark) -> Table:
    return Table(
        "notes",
        StructType.fromDDL("time timestamp, text string"),
        key=("time",),
        time="time",
    )


def apply_notes_batch(
    target: Store,
    table: Table,
    batch_name: str,
    text_by_day: dict[int, str],
    deleted: tuple[int, ...] = (),
) -> bool:
    """Apply a batch that upserts and deletes notes, keyed by day."""
    upserts_df = create_local_dataframe(
        target.spark,
        [(at(day * SECONDS_PER_DAY), text) for day, text in text_by_day.items()],
        table.schema,
    )
    deletes_df = create_local_dataframe(
        target.spark,
        [(at(day * SECONDS_PER_DAY), None) for day in deleted],
        table.schema,
    )
    return target.apply(
        batch_name, lambda batch: batch.write(table, upserts_df, deletes_df)
    )


def test_batch_upserts_and_deletes_are_idempotent(spark, tmp_path, notes):
    initial_store = Store(spark, str(tmp_path))
    assert_rows(initial_store.read(notes), [])
    apply_notes_batch(initial_store, notes, "a/1", {1: "old", 2: "kept", 3: "doomed"})
    snapshot_df = initial_store.read(notes)
    apply_notes_batch(initial_store, notes, "empty", {})
    apply_notes_batch(initial_store, notes, "b", {1: "new"}, deleted=(1, 3))
    reopened_store = Store(spark, str(tmp_path))
    assert not apply_notes_batch(reopened_store, notes, "a/1", {1: "replayed"})
    assert_rows(
        reopened_store.read(notes),
        [(at(SECONDS_PER_DAY), "new"), (at(2 * SECONDS_PER_DAY), "kept")],
    )
    assert snapshot_df.count() == 3


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path, notes):
    target = Store(spark, str(tmp_path))

    def write_then_fail(batch):
        batch.write(
            notes, create_local_dataframe(spark, [(at(0), "half")], notes.schema)
        )
        assert (batch.read(notes).count(), target.read(notes).count()) == (1, 0)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        target.apply("a", write_then_fail)
    assert apply_notes_batch(target, notes, "a", {5: "whole"})
    assert_rows(target.read(notes), [(at(5 * SECONDS_PER_DAY), "whole")])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path, notes):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    apply_notes_batch(first_writer, notes, "a", {1: "one"})
    apply_notes_batch(second_writer, notes, "b", {2: "other"})
    with pytest.raises(TabtrailError, match="another writer"):
        first_writer.apply(
            "c",
            lambda batch: apply_notes_batch(
                second_writer, notes, "d", {3: "in between"}
            ),
        )
    assert first_writer.read(notes).count() == 3


def test_compaction_preserves_partition_pruning_and_deletes(
    spark, tmp_path, notes, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_AFTER", 3)
    target = Store(spark, str(tmp_path))
    days = {int(at(9 * SECONDS_PER_DAY).timestamp()) // SECONDS_PER_DAY}
    apply_notes_batch(target, notes, "base", dict.fromkeys(range(30), "base"))
    base_files = set(target.read(notes).inputFiles())

    def assert_partitions_pruned(batch):
        partition_dirs = {
            Path(file).parent for file in batch.read(notes, days).inputFiles()
        }
        assert {path.name for path in partition_dirs} == {
            f"part={day}" for day in days
        } and len(partition_dirs) <= 3

    for edit in range(6):
        apply_notes_batch(
            target,
            notes,
            f"edit-{edit}",
            {9: f"edit {edit}"} | ({} if edit > 3 else {20: "doomed"}),
            deleted=(20,),
        )
        target.apply(f"look-{edit}", assert_partitions_pruned)
    current_df = target.read(notes)
    assert_rows(current_df.groupBy("text").count(), [("edit 5", 1), ("base", 28)])
    assert len(base_files & set(current_df.inputFiles())) == 28


def test_key_lookup_reads_one_bucket_after_bucket_setting_changes(spark, tmp_path):
    table = Table("numbers", StructType.fromDDL("id bigint"), key=("id",), bucket="id")
    spark.conf.set(store.BUCKETS_SETTING, "5")
    Store(spark, str(tmp_path)).apply(
        "all", lambda batch: batch.write(table, spark.range(100))
    )
    spark.conf.unset(store.BUCKETS_SETTING)

    def assert_buckets_pruned(batch):
        matched_df = batch.read(table, matching=spark.range(42, 43))
        assert_rows(matched_df, [(42,)])
        assert (len(matched_df.inputFiles()), len(batch.read(table).inputFiles())) == (
            1,
            5,
        )

    Store(spark, str(tmp_path)).apply("look", assert_buckets_pruned)
