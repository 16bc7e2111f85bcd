"""Ordered operations on event timelines that avoid processing a whole timeline in one task.

A timeline is partitioned into fixed-width *time buckets*, and oversized buckets (from a burst or a stuck
clock) are divided further into skew splits. Each resulting partition is a *slice*. Window functions over
events run per slice. Cross-slice values are computed from one summary row per slice, so the summary size
scales with the time range rather than with event density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    unix_micros,
)

from tabtrail.functions.times import MINUTE, floor_to
from tabtrail.operators.skew import SKEW_SPLIT_COLUMN, SkewSplits

DEVICE_KEY = ("device_id",)
TIME_BUCKET_WIDTH = 15 * MINUTE


def time_bucket_column(width: int) -> str:
    """Return the name of the column that holds the start of a row's time bucket, in microseconds."""
    return f"_cell_{width}"


def with_time_bucket(rows: DataFrame, time: str, width: int) -> DataFrame:
    """Add the time bucket column if it is missing.

    Operators preserve an existing time bucket column, so adding it once lets consecutive
    operators share one shuffle.
    """
    if time_bucket_column(width) in rows.columns:
        return rows
    return rows.withColumn(
        time_bucket_column(width), floor_to(unix_micros(time), width)
    )


def explode_time_buckets(
    start_micros: Column, end_micros: Column, width: int
) -> Column:
    """Return a generator expression that emits one row per time bucket overlapping the closed interval."""
    buckets = sequence(
        floor_to(start_micros, width), floor_to(end_micros, width), lit(width)
    )
    return explode(buckets).alias(time_bucket_column(width))


class Timeline:
    """Rows grouped by ``keys``, ordered by ``time`` and a unique ``tiebreaker_col``, and partitioned into slices.

    Computing skew splits requires a scan of the rows, unless an earlier step passes its splits as ``lanes``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time: str,
        tiebreaker_col: str,
        width: int = TIME_BUCKET_WIDTH,
        lanes: SkewSplits | None = None,
    ):
        self._rows = with_time_bucket(rows, time, width)
        slice_order = [time_bucket_column(width)]
        lanes = lanes or SkewSplits.find(
            self._rows, [*keys, *slice_order], [time, tiebreaker_col]
        )
        if lanes.most_cuts:
            self._rows = lanes.assign(self._rows)
            slice_order.append(SKEW_SPLIT_COLUMN)
        self._slice = [*keys, *slice_order]
        self.within_slice = Window.partitionBy(*self._slice).orderBy(
            time, tiebreaker_col
        )
        self.across_slices = Window.partitionBy(*keys).orderBy(*slice_order)

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per slice, for use with the ``across_slices`` window."""
        return self._rows.groupBy(*self._slice).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )

    def annotate(self, summary: DataFrame, **columns: Column) -> DataFrame:
        """Add ``columns``, defined over the ``within_slice`` window, and join each row to its slice summary."""
        return self._rows.withColumns(columns).join(summary, self._slice, "left")


def with_row_index(
    rows: DataFrame, keys: Sequence[str], time: str, tiebreaker_col: str, index_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index per timeline. If ``keys`` is empty, the index is global."""
    timeline = Timeline(rows, keys, time, tiebreaker_col)
    sizes = timeline.summarize(_size=count("*"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(timeline.across_slices) - col("_size")
    )
    ranked = timeline.annotate(offsets, _rank=row_number().over(timeline.within_slice))
    return ranked.select(*rows.columns, expr("_offset + _rank - 1").alias(index_col))
