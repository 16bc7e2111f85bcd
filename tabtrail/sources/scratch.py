"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructType, TimestampType

from tabtrail.errors import require_setting
from tabtrail.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"
_HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile larger methods, and interpreting them is far slower than skipping whole-stage codegen.
_MAX_JIT_METHOD_BYTES = 8_000

_scoped_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured except in local mode, which defaults to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        is_local_mode = sc.master == "local" or sc.master.startswith("local[")
        require_setting(
            is_local_mode,
            f"set {CHECKPOINT_SETTING} to a folder that all executors share",
        )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabtrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tabtrail-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a built-in Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _timestamp_and_double_paths(schema: StructType) -> Iterator[str]:
    """Yield the Parquet column paths of timestamp and double columns, including array elements."""
    for field in schema:
        column_path = field.name
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            column_path = f"{column_path}.list.element"
            data_type = data_type.elementType
        if isinstance(data_type, TimestampType | DoubleType):
            yield column_path


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str | None = None,
    partition_by: str | None = None,
    **options: int,
) -> None:
    """Write Parquet with plain-encoded timestamps and doubles, keeping generated code within the JIT size limit.

    By default, timestamps are converted to 12-byte INT96 and all values are dictionary-encoded. Timestamps and
    measurements have high cardinality, so this is expensive and saves little space.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name in _timestamp_and_double_paths(rows.schema)
    }
    with (
        session_setting(rows.sparkSession, _TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS"),
        session_setting(
            rows.sparkSession, _HUGE_METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES
        ),
    ):
        rows.write.options(**encoding_options, **options).parquet(
            path, mode, partition_by
        )


def materialize(
    rows: DataFrame, partition_by: str | None = None, **write_options: int
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream reads benefit from column pruning and the optimizer
    has accurate size statistics. The upstream shuffle files are no longer needed, so Spark removes them immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        write_parquet(rows, path, partition_by=partition_by, **write_options)
    _scoped_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created inside the block.

    Use it where all results are written to other tables, so that a long-running job does not accumulate scratch data.
    """
    scratch_paths: list[str] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)
