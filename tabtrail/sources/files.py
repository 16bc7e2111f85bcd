"""Read and write small files (models, commit records, run records) through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tabtrail.errors import MissingInputError, TabtrailError


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted, non-hidden names in ``folder`` that match a glob, or an empty list if it does not exist."""
    fs, glob_path = locate(spark, f"{folder}/{pattern}")
    names = (status.getPath().getName() for status in fs.globStatus(glob_path) or [])
    return sorted(name for name in names if not name.startswith("."))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    try:
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise MissingInputError(f"{path} is missing or unreadable") from error


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating parent directories as needed."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError as error:
        raise MissingInputError(f"{path} does not hold JSON") from error


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a single-line JSON file."""
    write_bytes(spark, path, json.dumps(value, default=str).encode())


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. Fail if the target already exists."""
    temp_path = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        locate(spark, temp_path)[1], hadoop_path
    ):
        raise TabtrailError(f"{path} was published by another writer")
