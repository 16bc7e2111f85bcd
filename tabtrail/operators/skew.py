"""Skew-resistant window functions and joins.

A window function processes each group in a single task. This module detects oversized groups from a small hash
sample and divides them into *splits*: contiguous ranges of about ``spark.tabtrail.laneRows`` rows. The window
runs per split, and a one-row summary of each split supplies the values needed across split boundaries.

Sampling affects only the boundaries, never the result. Boundaries are materialized so that a retried task
assigns every row to the same split. If no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from tabtrail.sources.scratch import materialize

SKEW_SPLIT_ROWS_SETTING = "spark.tabtrail.laneRows"
DEFAULT_SKEW_SPLIT_ROWS = 250_000

# Split boundaries are broadcast. If their count would exceed this limit, all splits are made larger instead.
MAX_CUTS = 250_000

SKEW_SPLIT_COLUMN = "_lane"

_SAMPLES_PER_SPLIT = 8
_BITS_PER_LOOKUP = 5


def get_skew_split_rows(spark: SparkSession) -> int:
    """Return the target number of rows per split."""
    return int(spark.conf.get(SKEW_SPLIT_ROWS_SETTING, str(DEFAULT_SKEW_SPLIT_ROWS)))


def is_sampled(spark: SparkSession, identity: Sequence[str]) -> Column:
    """Return a predicate that samples a few rows per split. ``identity`` must be unique within a group."""
    return (
        xxhash64(*identity) % max(1, get_skew_split_rows(spark) // _SAMPLES_PER_SPLIT)
        == 0
    )


def _group(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys).alias("_group")


@dataclass(frozen=True)
class SkewSplits:
    """Split boundaries for any oversized groups. A row's split index is the number of boundaries at or before it."""

    keys: Sequence[str]
    order: Sequence[str | Column]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewSplits:
        """Compute split boundaries by sampling ``rows``. ``order`` must be unique within a group."""
        return cls.from_sample(
            rows.filter(is_sampled(rows.sparkSession, [*keys, *order])), keys, order
        )

    @classmethod
    def from_sample(
        cls, sample: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewSplits:
        """Compute split boundaries from a sample selected with ``is_sampled``."""
        sort_keys = sample.select(_group(keys), struct(*order).alias("_place"))
        boundary_count = expr(f"count div {_SAMPLES_PER_SPLIT}")
        total, max_per_group = (
            sort_keys.groupBy("_group")
            .count()
            .agg(F.sum(boundary_count), F.max(boundary_count))
            .first()
        )
        scale_factor = math.ceil((total or 1) / MAX_CUTS)
        if (max_per_group or 0) < scale_factor:
            return cls(keys, order)
        stride = scale_factor * _SAMPLES_PER_SPLIT
        ranked = sort_keys.withColumn(
            "rank", row_number().over(Window.partitionBy("_group").orderBy("_place"))
        )
        boundaries = ranked.filter(f"rank % {stride} = 0").withColumn(
            "rank", expr(f"int(rank div {stride})")
        )
        return cls(keys, order, materialize(boundaries), max_per_group // scale_factor)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the split index by binary search over the boundaries. Each broadcast join resolves a few of its bits."""
        split_df = rows.select(
            "*",
            _group(self.keys),
            struct(*self.order).alias("_place"),
            lit(0).alias(SKEW_SPLIT_COLUMN),
        )
        num_bits = self.most_cuts.bit_length()
        for low_bit in reversed(range(0, num_bits, _BITS_PER_LOOKUP)):
            stride = 2**low_bit
            level_boundaries = (
                self.cuts.withColumn(
                    SKEW_SPLIT_COLUMN,
                    expr(f"rank - rank % {stride * 2**_BITS_PER_LOOKUP}"),
                )
                .filter(f"rank % {stride} = 0 AND rank > {SKEW_SPLIT_COLUMN}")
                .groupBy("_group", SKEW_SPLIT_COLUMN)
                .agg(sort_array(collect_list("_place")).alias("_cuts"))
            )
            split_df = split_df.join(
                broadcast(level_boundaries), ["_group", SKEW_SPLIT_COLUMN], "left"
            ).withColumn("_passed", lit(0))
            for bit in reversed(range(min(_BITS_PER_LOOKUP, num_bits - low_bit))):
                step_expr = (
                    f"if(get(_cuts, _passed + {2**bit - 1}) <= _place, {2**bit}, 0)"
                )
                split_df = split_df.withColumn(
                    "_passed", expr(f"_passed + {step_expr}")
                )
            split_df = split_df.withColumn(
                SKEW_SPLIT_COLUMN, expr(f"{SKEW_SPLIT_COLUMN} + {stride} * _passed")
            ).drop("_cuts")
        return split_df.select(*rows.columns, SKEW_SPLIT_COLUMN)

    def window(
        self,
        rows: DataFrame,
        inside: dict[str, Column],
        summary: dict[str, Column],
        across: dict[str, Column],
    ) -> DataFrame:
        """Add the ``inside`` columns and a ``_carried`` struct of the ``across`` columns (null for unsplit groups).

        ``across`` is evaluated over the per-split ``summary`` aggregates, which have at most two rows per boundary.
        """
        split_key = struct(*self.keys, SKEW_SPLIT_COLUMN).alias("_lane_key")
        skewed_groups = broadcast(self.cuts.select("_group").distinct())
        cross_split_values = materialize(
            self.assign(
                rows.select("*", _group(self.keys))
                .join(skewed_groups, "_group", "left_semi")
                .drop("_group")
            )
            .groupBy(*self.keys, SKEW_SPLIT_COLUMN)
            .agg(*(aggregate.alias(name) for name, aggregate in summary.items()))
            .select(
                split_key,
                struct(*(value.alias(name) for name, value in across.items())).alias(
                    "_carried"
                ),
            )
        )
        windowed = self.assign(rows).withColumns(inside)
        return windowed.select("*", split_key).join(
            broadcast(cross_split_values), "_lane_key", "left"
        )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    lanes: SkewSplits | None = None,
) -> DataFrame:
    """Add ``_before`` and ``_after``: the previous and next non-null ``value`` within the group."""

    def build_lag_lead(
        window: WindowSpec, lag_col: str, lead_col: str
    ) -> dict[str, Column]:
        return {
            "_before": expr(f"lag({lag_col}) IGNORE NULLS").over(window),
            "_after": expr(f"lead({lead_col}) IGNORE NULLS").over(window),
        }

    lanes = lanes or SkewSplits.find(rows, keys, order)
    if not lanes.most_cuts:
        return rows.withColumns(
            build_lag_lead(Window.partitionBy(*keys).orderBy(*order), value, value)
        )
    sort_key = when(col(value).isNotNull(), struct(*order))
    windowed = lanes.window(
        rows,
        inside=build_lag_lead(
            Window.partitionBy(*keys, SKEW_SPLIT_COLUMN).orderBy(*order), value, value
        ),
        summary={"head": min_by(value, sort_key), "tail": max_by(value, sort_key)},
        across=build_lag_lead(
            Window.partitionBy(*keys).orderBy(SKEW_SPLIT_COLUMN), "tail", "head"
        ),
    )
    neighbour_cols = (
        coalesce(side, f"_carried.{side}").alias(side) for side in ("_before", "_after")
    )
    return windowed.select(*rows.columns, *neighbour_cols)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """For each column in ``terms``, add ``NAME_before`` (sum of the group's preceding rows) and ``NAME_total``."""

    def build_sums(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_sums = {
            f"{column}_before": coalesce(F.sum(column).over(preceding_frame), lit(0))
            for column in terms
        }
        return prefix_sums | {
            f"{column}_total": F.sum(column).over(full_frame) for column in terms
        }

    splits = SkewSplits.find(rows, keys, order)
    if not splits.most_cuts:
        return rows.withColumns(build_sums(Window.partitionBy(*keys).orderBy(*order)))
    windowed = splits.window(
        rows,
        inside=build_sums(Window.partitionBy(*keys, SKEW_SPLIT_COLUMN).orderBy(*order)),
        summary={column: F.sum(column) for column in terms},
        across=build_sums(Window.partitionBy(*keys).orderBy(SKEW_SPLIT_COLUMN)),
    )
    return windowed.selectExpr(
        *rows.columns,
        *(
            f"{column}_before + coalesce(_carried.{column}_before, 0) AS {column}_before"
            for column in terms
        ),
        *(
            f"coalesce(_carried.{column}_total, {column}_total) AS {column}_total"
            for column in terms
        ),
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size with few rows per key, tolerating any number of hot keys in ``rows``.

    Adaptive query execution splits skewed join partitions based on their measured size, unless an adjacent
    aggregation shares the join's partitioning. That is common here, since lookups are built by aggregation.
    Adding a hash of the keys as an extra join key gives the join its own partitioning.
    """
    key_hash = F.hash(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")
