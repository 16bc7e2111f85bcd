"""Versioned Parquet tables for the incremental and streaming jobs.

A batch writes only its inserted, updated and deleted rows to a new directory, partitioned by day or by hash
bucket, and reads only the partitions it needs. It then publishes a small commit record listing the active
directories of each partition. Readers use the latest record, so commits are atomic, and the record file names
identify the committed batches. Files are never overwritten. A store supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
)
from pyspark.sql.types import StructType

from tabtrail.errors import TabtrailError
from tabtrail.functions.times import epoch_day
from tabtrail.operators.skew import join_lookup
from tabtrail.sources import files
from tabtrail.sources.scratch import scratch_scope
from tabtrail.sources.tables import create_local_dataframe

# Number of hash buckets for tables not partitioned by time. The value is fixed when the store is created.
BUCKETS_SETTING = "spark.tabtrail.storeBuckets"
DEFAULT_BUCKETS = 16

# Compact a partition's newest parts once this many have accumulated at the same compaction level.
MERGE_AFTER = 16


@dataclass(frozen=True)
class Table:
    """A table definition. Writes are upserts if ``key`` is set, and appends otherwise.

    The table is partitioned by the day of the ``time`` column or by a hash of the ``bucket`` column; both must be
    immutable for a given key. If ``until`` names an end timestamp, reads by day also find a row on every day it spans.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time: str | None = None
    until: str | None = None
    bucket: str | None = None

    def days_of(self, rows: DataFrame | WriteResult) -> set[int]:
        """Return the distinct epoch days of ``rows``. The result size is bounded by the date range.

        This triggers a scan unless ``rows`` is a ``WriteResult``.
        """
        return (
            set(rows.days)
            if isinstance(rows, WriteResult)
            else self.partitions_of(rows, 1)
        )

    def partitions_of(self, rows: DataFrame, buckets: int) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return {
            pid for (pid,) in rows.select(self.partition(buckets)).distinct().collect()
        }

    def partition(self, buckets: int) -> Column:
        """Return the column expression for a row's partition ID."""
        if self.bucket:
            return pmod(
                F.hash(col(self.bucket).cast(self.schema[self.bucket].dataType)),
                lit(buckets),
            )
        return coalesce(epoch_day(self.time), lit(0)) if self.time else lit(0)


class _PartitionPart(NamedTuple):
    """One write's output for a partition: its directory, its compaction level and the last day its rows cover."""

    folder: str
    merges: int
    reach: int


# Maps each partition ID to its parts, oldest first.
_Partitions = dict[int, list[_PartitionPart]]


def _referenced_folders(partitions: _Partitions) -> set[str]:
    return {part.folder for parts in partitions.values() for part in parts}


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    if not table.key:
        return rows
    version_rank = row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("_version"), "_deleted")
    )
    return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _drop_deleted_rows(table: Table, rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _deleted").select(*table.schema.names)


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int,
        tables: dict[str, _Partitions],
    ):
        self.spark = spark
        self._root = root
        self._buckets = buckets
        self._tables = tables

    def days(self, table: Table) -> set[int]:
        """Return the epoch days for which the table has stored rows."""
        return set(self._tables.get(table.name, {}))

    def read(
        self,
        table: Table,
        days: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned to partitions covering ``days`` and semi-joined to ``matching``.

        The columns of ``matching`` must be immutable for a given key. If they include the bucket column, other
        buckets are pruned. Only a partition's newer parts are deduplicated by version; its oldest part is
        anti-joined against their keys.
        """
        partitions = self._tables.get(table.name, {})
        if days is not None:
            end_days = {
                pid: max(part.reach for part in parts)
                for pid, parts in partitions.items()
            }
            partitions = {
                pid: partitions[pid]
                for pid in partitions
                if any(pid <= d <= end_days[pid] for d in days)
            }
        if partitions and matching is not None and table.bucket in matching.columns:
            partitions = {
                pid: partitions[pid]
                for pid in table.partitions_of(matching, self._buckets)
                & set(partitions)
            }

        def scan_parts(part_slice: slice) -> DataFrame:
            df = self._scan(
                table, {pid: parts[part_slice] for pid, parts in partitions.items()}
            )
            return (
                df
                if matching is None
                else join_lookup(df, matching.distinct(), matching.columns, "left_semi")
            )

        if not table.key or all(len(parts) == 1 for parts in partitions.values()):
            return _drop_deleted_rows(table, scan_parts(slice(None)))
        changes_df = scan_parts(slice(1, None))
        unchanged_df = scan_parts(slice(1)).join(
            changes_df.select(*table.key), list(table.key), "left_anti"
        )
        return _drop_deleted_rows(
            table, unchanged_df.unionByName(_get_latest_records(table, changes_df))
        )

    def _scan(self, table: Table, partitions: _Partitions) -> DataFrame:
        schema = (
            StructType([*table.schema])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        paths = [
            f"{self._root}/{part.folder}/part={pid}"
            for pid, parts in partitions.items()
            for part in parts
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )


@dataclass(frozen=True)
class WriteResult:
    """The rows stored by a write and the day partitions they were written to."""

    rows: DataFrame
    days: frozenset[int]


class Batch(Snapshot):
    """An in-progress batch. It reads its own writes, which are invisible to other readers until committed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int,
        tables: dict[str, _Partitions],
        version: int,
    ):
        super().__init__(spark, root, buckets, tables)
        self._version = version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables that is isolated from this batch's later writes."""
        tables = {name: dict(partitions) for name, partitions in self._tables.items()}
        return Snapshot(self.spark, self._root, self._buckets, tables)

    def write(
        self, table: Table, rows: DataFrame, deleted: DataFrame | None = None
    ) -> WriteResult:
        """Append or upsert ``rows``, and delete the keys in ``deleted`` that are not also in ``rows``.

        Deletes require the key to include the table's partitioning column.
        """
        changes_df = rows.selectExpr(*table.schema.names, "false AS _deleted")
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.selectExpr(*table.key, "true AS _deleted"),
                allowMissingColumns=True,
            )
        partitions = self._tables.setdefault(table.name, {})
        written = self._store(
            table, changes_df.withColumn("_version", lit(self._version).cast("long")), 0
        )
        partitions |= {
            pid: partitions.get(pid, []) + parts for pid, parts in written.items()
        }
        self._merge_recent(table, partitions, 0)
        return WriteResult(
            _drop_deleted_rows(table, self._scan(table, written)),
            frozenset(written if table.time else ()),
        )

    def try_write(
        self, table: Table, rows: DataFrame
    ) -> tuple[WriteResult, Callable[[], None]]:
        """Call ``write`` and return its result with a rollback function, valid until the table's next write.

        Rolling back deletes only the uncommitted directories created by this write.
        """
        previous_partitions = dict(self._tables.get(table.name, {}))
        result = self.write(table, rows)
        new_folders = _referenced_folders(
            self._tables[table.name]
        ) - _referenced_folders(previous_partitions)

        def rollback() -> None:
            self._tables[table.name] = previous_partitions
            for folder in new_folders:
                file_system, path = files.locate(self.spark, f"{self._root}/{folder}")
                file_system.delete(path, True)

        return result, rollback

    def _store(self, table: Table, rows: DataFrame, level: int) -> _Partitions:
        """Write ``rows`` to a new directory and return the new parts by partition.

        Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
        """
        folder = f"{table.name}/{self._version:010d}-{uuid.uuid4().hex}"
        observation = Observation()
        end_day_col = (
            greatest("part", epoch_day(table.until)) if table.until else col("part")
        )
        (
            rows.withColumn("part", table.partition(self._buckets))
            .hint("rebalance", "part")
            .observe(
                observation, collect_set(array("part", end_day_col)).alias("extents")
            )
            .sortWithinPartitions("part", *(table.key or filter(None, [table.bucket])))
            .write.parquet(f"{self._root}/{folder}", partitionBy="part")
        )
        return {
            pid: [_PartitionPart(folder, level, end_day)]
            for pid, end_day in sorted(observation.get["extents"])
        }

    def _merge_recent(self, table: Table, partitions: _Partitions, level: int) -> None:
        """Compact each partition's newest ``MERGE_AFTER`` parts if all are at ``level``, then try the next level.

        Rewrites per row grow logarithmically (base ``MERGE_AFTER``) with the number of writes to its partition.
        """
        to_compact = {
            pid: parts[-MERGE_AFTER:]
            for pid, parts in partitions.items()
            if [part.merges for part in parts[-MERGE_AFTER:]] == [level] * MERGE_AFTER
        }
        if to_compact:
            compacted = self._store(
                table,
                _get_latest_records(table, self._scan(table, to_compact)),
                level + 1,
            )
            partitions |= {
                pid: partitions[pid][:-MERGE_AFTER] + compacted[pid]
                for pid in to_compact
            }
            self._merge_recent(table, partitions, level + 1)


def _commit_suffix(batch_name: str) -> str:
    """Return the commit file suffix. The batch name is hashed because it may be too long for a file name."""
    return f"-{hashlib.sha256(batch_name.encode()).hexdigest()[:32]}.json"


class Store:
    """A directory of tables that are updated together in atomic batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log = f"{self.root}/_commits"
        self._commits = files.list_names(spark, self._log)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        self._catch_up()
        return Snapshot(self.spark, self.root, *self._latest()).read(table)

    def is_done(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        self._catch_up()
        suffix = _commit_suffix(batch_name)
        return any(commit.endswith(suffix) for commit in reversed(self._commits))

    def apply(self, batch_name: str, change: Callable[[Batch], object]) -> bool:
        """Run ``change`` and commit its writes, unless the batch is already committed. Return whether it ran."""
        if self.is_done(batch_name):
            return False
        (buckets, tables), version = self._latest(), len(self._commits)
        with scratch_scope(self.spark):
            change(Batch(self.spark, self.root, buckets, tables, version))
        self._catch_up()
        if len(self._commits) != version:
            raise TabtrailError(
                f"another writer changed {self.root} while {batch_name} was being applied"
            )
        commit_path = f"{self._log}/{version:010d}{_commit_suffix(batch_name)}"
        files.publish_json(
            self.spark,
            commit_path,
            {"batch": batch_name, "buckets": buckets, "tables": tables},
        )
        return True

    def _catch_up(self) -> None:
        while next_commits := files.list_names(
            self.spark, self._log, f"{len(self._commits):010d}-*"
        ):
            self._commits.append(next_commits[0])

    def _latest(self) -> tuple[int, dict[str, _Partitions]]:
        if not self._commits:
            return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))), {}
        commit = files.read_json(self.spark, f"{self._log}/{self._commits[-1]}")
        return commit["buckets"], {
            table: {
                int(pid): [_PartitionPart(*part) for part in parts]
                for pid, parts in partitions.items()
            }
            for table, partitions in commit["tables"].items()
        }
