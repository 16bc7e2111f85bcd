"""Approximate reports built on fixed-size sketches, for when the exact reports are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from tabtrail.errors import require_setting
from tabtrail.functions.times import utc_date
from tabtrail.operators.tallies import fill_missing_labels
from tabtrail.sources.tables import create_local_dataframe

# 2^15 registers: a standard error of 0.6% for 16 KB per sketch.
_HLL_LOG_REGISTERS = 15

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# A single task merges the frequent-items sketches of all partitions, so cap the partition count.
_MAX_SKETCHES = 8_192

_DISTINCT_COUNT_COLUMNS = ("domain", "url", "title")


def distinct_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct domains, URLs and titles per date, plus an "all" row that merges the daily sketches."""
    # HLL sketches ignore empty strings, which count as values here, so hash the input first.
    sketches = [
        expr(
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_HLL_LOG_REGISTERS}) AS {name}"
        )
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    estimates = (
        history.groupBy(utc_date("event_time").alias("date"))
        .agg(count("*").alias("views"), *sketches)
        .selectExpr("*", "explode(array(string(date), 'all')) AS period_label")
        .groupBy("period_label")
        .agg(
            F.sum("views").alias("event_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}s")
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )
    return fill_missing_labels(
        estimates, "period_label", ["all"], estimates.columns[1:]
    )


def usage_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate memory usage quantiles for each device over all of its samples."""
    estimates = percentile_approx(
        "usage_percent", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        samples.groupBy("device_id")
        .agg(count("*").alias("sample_count"), estimates.alias("estimates"))
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percent_point")
        )
        .selectExpr(
            "device_id",
            "percent_point",
            "sample_count",
            "estimates[position] AS approx_usage_percent",
        )
    )


def frequent_urls(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the URLs with at least ``min_share`` of all page views, without shuffling the long tail.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts only those candidates to remove the false positives.
    """
    require_setting(0.0002 <= min_share <= 1, "min_share must lie between 0.0002 and 1")
    hashed = history.select("url", xxhash64("url").alias("url_hash"))
    (hashes,) = (
        hashed.coalesce(_MAX_SKETCHES).freqItems(["url_hash"], min_share / 2).first()
    )
    candidates = create_local_dataframe(
        history.sparkSession, [(url_hash,) for url_hash in hashes], "url_hash bigint"
    )
    total_events = history.count()
    return (
        hashed.join(broadcast(candidates), "url_hash", "left_semi")
        .groupBy("url")
        .agg(count("*").alias("approx_visits"))
        .filter(col("approx_visits") / max(total_events, 1) >= min_share)
        .withColumn("total_events", lit(total_events).cast("bigint"))
    )
