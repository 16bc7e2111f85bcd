"""Extract page views from uploaded SQLite browser history files.

The task that reads an upload only extracts its ``visits`` and ``urls`` tables. Joining them, deduplicating a
device's overlapping uploads and all downstream steps run as native Spark operations.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabtrail.operators.skew import join_lookup
from tabtrail.operators.validation import require_columns
from tabtrail.operators.versions import get_latest_rows
from tabtrail.sources.history import normalize_visits
from tabtrail.sources.schemas import HISTORY_UPLOADS

# Visit, URL and rejection records share one schema, with ``kind`` as the discriminator.
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("upload_id", "device_id", "uploaded_micros"), pa.int64())
    | {"kind": pa.string()}
    | dict.fromkeys(("url_id", "visit_id", "visit_time", "visit_count"), pa.int64())
    | dict.fromkeys(("url", "title", "reason"), pa.string())
)
_VISITS_AND_URLS_SQL = """
    SELECT 'visit', CAST(url AS INT), CAST(id AS INT), CAST(visit_time AS INT), NULL, NULL, NULL, NULL FROM visits
    UNION ALL
    SELECT 'url', CAST(id AS INT), NULL, NULL, CAST(visit_count AS INT), CAST(url AS TEXT), CAST(title AS TEXT), NULL
    FROM urls"""
_SQLITE_MAGIC = b"SQLite format 3\0"
_RECORDS_PER_BATCH = 10_000


def _read_database(content: bytes | None) -> list[tuple]:
    if not content:
        raise sqlite3.DatabaseError("no content")
    if not content.startswith(_SQLITE_MAGIC):
        raise sqlite3.DatabaseError("not a database")
    with closing(sqlite3.connect(":memory:")) as conn:
        # Reset header bytes 18 and 19: they may indicate WAL mode, which in-memory databases do not support.
        conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
        conn.text_factory = lambda raw: raw.decode(errors="replace")
        # PRAGMA page_size only returns the file's page size after another statement has read the header.
        check_result, page_count, page_size = (
            conn.execute(f"PRAGMA {pragma}").fetchone()[0]
            for pragma in ("quick_check", "page_count", "page_size")
        )
        if len(content) < page_size * page_count or check_result != "ok":
            raise sqlite3.DatabaseError("cut short or damaged")
        # Disable views: uploads are untrusted, and querying a view might never terminate.
        conn.setconfig(sqlite3.SQLITE_DBCONFIG_ENABLE_VIEW, False)
        return conn.execute(_VISITS_AND_URLS_SQL).fetchall()


def _iter_upload_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            *upload_metadata, content = (value.as_py() for value in row)
            try:
                records = _read_database(content)
            except sqlite3.Error as error:
                records = [("refusal", *[None] * 6, str(error))]
            yield from ((*upload_metadata, *record) for record in records)


def unpack_uploads(uploads: DataFrame) -> DataFrame:
    """Extract visit and URL records, plus one rejection record per unreadable upload. Materialize before use."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(_iter_upload_records(batches), _RECORDS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=_RECORD_SCHEMA
            )

    require_columns(uploads, HISTORY_UPLOADS.names, "the uploads")
    db_files = uploads.selectExpr(
        "upload_id",
        "device_id",
        "unix_micros(uploaded_at) AS uploaded_micros",
        "content",
    )
    return db_files.mapInArrow(unpack_batches, from_arrow_schema(_RECORD_SCHEMA))


def get_rejected_uploads(unpacked: DataFrame) -> DataFrame:
    """Return each unreadable upload with its rejection reason."""
    return unpacked.where("kind = 'refusal'").select("upload_id", "device_id", "reason")


def extract_uploaded_history(unpacked: DataFrame) -> DataFrame:
    """Return one row per visit with a URL and a valid timestamp, taken from the latest upload that contains it.

    Browsers delete old visits and reuse IDs in new profiles, so visits are deduplicated on the composite key of
    device, ID and time, and are retained even when they are missing from later uploads.
    """
    keys = ["device_id", "visit_id", "visit_time"]
    visits = unpacked.where("kind = 'visit'").select(
        *keys, "upload_id", "uploaded_micros", "url_id"
    )
    urls = unpacked.where("url IS NOT NULL").select(
        "upload_id", "url_id", "url", "title", "visit_count"
    )
    latest = get_latest_rows(
        join_lookup(visits, urls, ["upload_id", "url_id"]),
        keys,
        ["uploaded_micros", "upload_id"],
    )
    return normalize_visits(latest).select(
        "device_id", "visit_id", "event_time", "url", "title", "domain", "visit_count"
    )
