"""Streaming file sources and a ``foreachBatch`` sink that writes to a store.

Rows can arrive days late and must not be dropped, so these jobs cannot bound their state with a watermark. State is
therefore kept in stored tables and read back by day, rather than growing without bound on the executors. Each
micro-batch updates its tables in one commit keyed by its batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tabtrail.sources.memory_log import (
    LOGGER_FILE_SCHEMA,
    MALFORMED_LINE,
    has_device_folders,
    split_logger_files,
)
from tabtrail.sources.schemas import RAM_LOG
from tabtrail.sources.store import Batch, Store
from tabtrail.sources.tables import CSV_OPTIONS, build_string_schema


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_memory_log_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read memory log files as a stream of lines. A file with an unexpected header fails the stream.

    To read raw logger files, at least one ``device_id=N`` directory must exist when the stream starts.
    """
    if has_device_folders(spark, path):
        return split_logger_files(
            _create_stream_reader(spark, LOGGER_FILE_SCHEMA, files_per_batch).text(
                path, wholetext=True
            )
        )
    options = {
        "enforceSchema": False,
        "multiLine": multiline,
        "columnNameOfCorruptRecord": MALFORMED_LINE,
    }
    schema = build_string_schema([*RAM_LOG.names, MALFORMED_LINE])
    return (
        _create_stream_reader(spark, schema, files_per_batch)
        .options(**CSV_OPTIONS, **options)
        .csv(path)
    )


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Batch, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``process_batch`` to the store exactly once per micro-batch.

    With a trigger ``interval`` such as "10 minutes", the query runs until stopped. Without one, it processes all
    available data and terminates; restarting it resumes from the checkpoint.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(
            f"micro-batch-{batch_id}", lambda batch: process_batch(batch, batch_df)
        ):
            # A stateful query must still execute a replayed batch, or its state store would miss that version.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_stream")
        .trigger(**trigger)
        .start()
    )
