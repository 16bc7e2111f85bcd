"""Read, parse and validate the memory logger's CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    posexplode,
    raise_error,
    shiftrightunsigned,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tabtrail.functions.text import parse_instant, parse_number
from tabtrail.operators.validation import require_columns
from tabtrail.sources import files
from tabtrail.sources.schemas import MEMORY_COLUMNS, RAM_LOG
from tabtrail.sources.tables import read_csv_as_strings

# Corrupt record column: holds the raw text of a line with too few or too many fields.
MALFORMED_LINE = "malformed_line"

LOGGER_FILE_SCHEMA = "value string, device_id string"


def has_device_folders(spark: SparkSession, path: str) -> bool:
    """Return whether the log consists of raw logger files in ``device_id=N`` partition directories."""
    return bool(files.list_names(spark, path, "device_id=*"))


def split_logger_files(logger_files: DataFrame) -> DataFrame:
    """Split logger files read by the text source with ``wholetext`` into one row per line, in batch or streaming.

    The header must include ``timestamp`` and the four memory columns, in any order; otherwise the job fails.
    A line's ID is a hash of its device and file name plus its line number, so it never depends on other files.
    """

    def split_fields(line: Column) -> Column:
        return split(translate(line, '"\ufeff', ""), ",")

    file_lines = split("value", "\r?\n")
    numbered_lines = logger_files.select(
        "device_id",
        shiftrightunsigned(xxhash64("device_id", "_metadata.file_name"), 2).alias(
            "file"
        ),
        split_fields(file_lines[0]).alias("header"),
        file_lines.alias("lines"),
    ).select("device_id", "file", "header", posexplode("lines").alias("number", "line"))
    data_lines = numbered_lines.filter("number > 0 AND line <> ''").withColumn(
        "fields", split_fields(col("line"))
    )

    def get_field(name: str) -> Column:
        pos = array_position("header", name).cast("int")
        return when(pos > 0, get("fields", pos - 1)).otherwise(
            raise_error(f"a logger file lacks {name}")
        )

    return data_lines.select(
        expr("string(file + number) AS line_id"),
        "device_id",
        get_field("timestamp").alias("sample_time"),
        *(get_field(name).alias(name) for name in MEMORY_COLUMNS),
        when(size("fields") != size("header"), col("line")).alias(MALFORMED_LINE),
    )


def read_memory_log(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file, a CSV directory or per-device logger files (see ``split_logger_files``) as string columns.

    Set ``multiline`` only if quoted fields contain line breaks: such files are not splittable across tasks,
    and an unmatched quote merges the following lines into one field.
    """
    if has_device_folders(spark, path):
        return split_logger_files(
            spark.read.schema(LOGGER_FILE_SCHEMA).text(path, wholetext=True)
        )
    return read_csv_as_strings(
        spark,
        path,
        RAM_LOG.names,
        multiLine=multiline,
        columnNameOfCorruptRecord=MALFORMED_LINE,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, setting invalid values to null, and add validation flags.

    The ``raw`` struct preserves the text of invalid lines and is null for valid ones.
    """
    require_columns(lines, RAM_LOG.names, "the memory log")
    if MALFORMED_LINE not in lines.columns:
        lines = lines.withColumn(MALFORMED_LINE, lit(None).cast("string"))
    parsed = lines.select(
        *(col(name).try_cast("bigint") for name in ("line_id", "device_id")),
        parse_instant("sample_time").alias("sample_time"),
        *(parse_number(name).alias(name) for name in MEMORY_COLUMNS),
        struct(*RAM_LOG.names, MALFORMED_LINE).alias("raw"),
    )
    numbers_valid = " AND ".join(f"{name} IS NOT NULL" for name in MEMORY_COLUMNS)
    all_valid = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in RAM_LOG.names),
            f"raw.{MALFORMED_LINE} IS NULL",
        ]
    )
    return parsed.selectExpr(
        *RAM_LOG.names,
        "sample_time IS NOT NULL AS has_valid_time",
        f"{numbers_valid} AS has_valid_numbers",
        f"{all_valid} AS is_valid",
        f"if({all_valid}, NULL, raw) AS raw",
    )


def get_valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed readings. Implausible values are kept and validated downstream."""
    return parsed.filter("is_valid").select(*RAM_LOG.names)


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines as raw text, with their validation flags."""
    return parsed.filter("NOT is_valid").select(
        "raw.*", "has_valid_time", "has_valid_numbers"
    )
