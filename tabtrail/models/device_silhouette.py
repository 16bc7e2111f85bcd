"""Exact silhouette scores computed over each device's sessions.

The metric needs all pairwise distances within a device, but pairs are never materialized as rows. A device's
sessions are grouped into blocks of bounded size, a *tile* is a pair of blocks, and a task reduces each tile
directly to distance sums per session and segment. Most devices fit in a single tile; the tiles of a device with
many sessions are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from tabtrail.models.passes import to_numpy
from tabtrail.operators.sessions import SESSION_KEY

BLOCK_SESSIONS = 256

_DISTANCE_SUM_SCHEMA = "device_id bigint, session_id bigint, own bigint, other bigint, distance double, members bigint"


def _sum_tile_distances(
    device_id: int, rows: pa.StructArray, columns: pa.StructArray
) -> list[np.ndarray]:
    differences = to_numpy(rows.field("features"))[:, None] - to_numpy(
        columns.field("features")
    )
    distances = np.sqrt(np.einsum("ijk,ijk->ij", differences, differences))
    segments, labels, sizes = np.unique(
        to_numpy(columns.field("segment_id")), return_inverse=True, return_counts=True
    )
    sums = distances @ np.eye(len(segments))[labels]
    id_columns = (
        to_numpy(rows.field(name))[:, None] for name in ("session_id", "segment_id")
    )
    return [
        column.ravel()
        for column in np.broadcast_arrays(
            np.int64(device_id), *id_columns, segments, sums, sizes
        )
    ]


def _sum_batch_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _DISTANCE_SUM_SCHEMA.split(", ")]
    for batch in batches:
        tile_sums = [
            _sum_tile_distances(device_id.as_py(), rows.values, columns.values)
            for device_id, rows, columns in zip(*batch.columns, strict=True)
        ]
        if tile_sums:
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*tile_sums, strict=True)],
                column_names,
            )


def device_silhouettes(
    labelled_sessions: DataFrame, block_sessions: int = BLOCK_SESSIONS
) -> DataFrame:
    """Return each device's session count, segment count and mean silhouette (null if it has only one segment)."""
    blocks = labelled_sessions.groupBy(
        "device_id", expr(f"session_id div {block_sessions} AS block")
    ).agg(
        collect_list(struct("session_id", "segment_id", "features")).alias("sessions")
    )
    tiles = (
        blocks.join(
            blocks.toDF("device_id", "other_block", "other_sessions"), "device_id"
        )
        .repartition("device_id", "block", "other_block")
        .select("device_id", "sessions", "other_sessions")
    )
    return (
        tiles.mapInArrow(_sum_batch_distances, _DISTANCE_SUM_SCHEMA)
        .groupBy(*SESSION_KEY, "own", "other")
        .agg(
            expr(
                "try_divide(sum(distance), sum(members) - int(own = other)) AS mean_distance"
            )
        )
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("segments"),
            expr("min(mean_distance) FILTER (WHERE own = other) AS within"),
            expr("min(mean_distance) FILTER (WHERE own <> other) AS nearest"),
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(nearest - within, greatest(nearest, within)), 0D) AS silhouette",
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("session_count"),
            F.max("segments").alias("segment_count"),
            expr("if(max(segments) > 1, avg(silhouette), NULL) AS silhouette"),
        )
    )
