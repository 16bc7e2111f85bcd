"""Shared reporting helpers: histograms, top-N rankings, gap filling and single-row summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tabtrail.errors import require_setting
from tabtrail.sources.scratch import materialize


def fill_missing_range(
    counts: DataFrame, index_col: str, size: int, fill_cols: Sequence[str]
) -> DataFrame:
    """Return a row for every ``index_col`` value from 0 to ``size - 1``, filling nulls in ``fill_cols`` with 0."""
    index_df = counts.sparkSession.range(0, size, 1, 1).select(
        col("id").cast(counts.schema[index_col].dataType).alias(index_col)
    )
    return index_df.join(counts, index_col, "left").fillna(0, list(fill_cols))


def fill_missing_labels(
    counts: DataFrame, label_col: str, labels: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each missing value in ``labels``, filling nulls in ``fill_cols`` with 0."""
    labels_df = counts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return labels_df.join(counts, label_col, "full").fillna(0, list(fill_cols))


def histogram(rows: DataFrame, value: Column, bins: int, **counts: Column) -> DataFrame:
    """Build an equal-width histogram over the range of non-null values. Return no rows if there are none.

    ``counts`` must be additive aggregates. The last bin includes the maximum, and a zero-width range is
    widened by 0.5 on each side. The input is evaluated once and pre-aggregated by distinct value.
    """
    require_setting(bins >= 1, "bins must be at least 1")
    by_value = rows.groupBy(value.cast("double").alias("value")).agg(
        *(c.alias(name) for name, c in counts.items())
    )
    value_counts = materialize(by_value).dropna(subset="value")
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    num_bins = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = least(
        floor((col("value") - low) * bins / (high - low)), lit(bins - 1)
    ).cast("int")
    binned = value_counts.groupBy(bin_index.alias("bin")).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return fill_missing_range(binned, "bin", num_bins, list(counts)).select(
        "bin",
        (low + col("bin") * (high - low) / bins).alias("bin_start"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("bin_end"),
        *counts,
    )


def rank_top_n(
    counts: DataFrame, count_col: str, tiebreaker_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``count_col``, ranked from 1. Ties are broken by ascending ``tiebreaker_col``."""
    require_setting(n >= 1, "a top list needs at least one row")
    top_rows = counts.orderBy(desc(count_col), tiebreaker_col).limit(n)
    entry = struct(
        (-col(count_col)).alias("order"),
        tiebreaker_col,
        struct(*counts.columns).alias("row"),
    )
    ordered = top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
    return ordered.select(posexplode("entries")).select(
        (col("pos") + 1).alias(rank_col), "col.row.*"
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
