"""Parquet and CSV readers and writers that fail fast with descriptive errors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tabtrail.errors import DataValidationError, MissingInputError
from tabtrail.operators.validation import require_columns
from tabtrail.sources import files
from tabtrail.sources.scratch import write_parquet

# Spark error conditions for a path that is missing, contains no table, or contains a corrupt file.
_READ_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)

# Standard CSV dialect: header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps a stored type to the declared type that the Parquet reader can widen it to.
_TYPE_PROMOTIONS = {
    "byte": "long",
    "short": "long",
    "integer": "long",
    "float": "double",
    "timestamp_ntz": "timestamp",
}


@contextmanager
def unreadable_as_missing(path: str) -> Iterator[None]:
    """Re-raise Spark's missing or unreadable file errors as ``MissingInputError``. Other errors propagate."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if any(f"[{condition}" in str(error) for condition in _READ_ERROR_CONDITIONS):
            raise MissingInputError(f"{path} is missing or unreadable") from error
        raise


def listing_digest(spark: SparkSession, path: str) -> list[int]:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Only file metadata is read.
    """
    with unreadable_as_missing(path):
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return list(
        files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, with the columns of ``schema`` first, followed by any extra columns.

    The stored schema is validated first, because Spark fills missing columns with nulls when given a schema.
    """
    with unreadable_as_missing(path):
        df = spark.read.parquet(path)
    if schema is None:
        return df
    require_columns(df, schema.names, path)
    for field in schema:
        actual_type = df.schema[field.name].dataType.typeName()
        expected_type = field.dataType.typeName()
        if expected_type not in (actual_type, _TYPE_PROMOTIONS.get(actual_type)):
            raise DataValidationError(
                f"{path} holds {field.name} as {actual_type} instead of {expected_type}"
            )
    extra_fields = [column for column in df.schema if column.name not in schema.names]
    return spark.read.schema(StructType([*schema, *extra_fields])).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    write_parquet(df, path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with identical headers, with all columns as strings.

    The required columns may appear in any order, and extra columns are allowed.
    """
    with unreadable_as_missing(path):
        header_df = spark.read.options(**CSV_OPTIONS).csv(path)
    require_columns(header_df, required_columns, path)
    columns = [
        *header_df.columns,
        *filter(None, [options.get("columnNameOfCorruptRecord")]),
    ]
    return (
        spark.read.schema(build_string_schema(columns))
        .options(**CSV_OPTIONS, enforceSchema=False, **options)
        .csv(path)
    )


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting the directory."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters. Reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
