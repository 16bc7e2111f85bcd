"""Exact quantiles, summary statistics and box plots over any number of values.

Spark's built-in ``percentile`` keeps every distinct value of a group in the memory of one task. This module
counts the values first, then ranks them with a running sum that splits skewed groups where needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tabtrail.operators.skew import join_lookup, with_running_sums
from tabtrail.operators.tallies import fill_missing_labels
from tabtrail.sources.scratch import materialize

IQR_MULTIPLIER = 1.5


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value: str, **extra_aggs: Column
) -> DataFrame:
    """Return one ranked row per group and distinct ``value``, as input for this module's aggregates.

    ``copies`` is the number of rows with that value. Null values are retained but not ranked. ``extra_aggs``
    are computed in the same aggregation, so callers do not need a second pass.
    """
    value_counts = rows.groupBy(*keys, F.expr(f"double({value}) AS value")).agg(
        count("*").alias("copies"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    weighted = materialize(value_counts).selectExpr(
        "*", "if(value IS NULL, 0, copies) AS n", "value * copies AS mass"
    )
    return with_running_sums(weighted, keys, ["value"], ["n", "mass"])


def quantile(probability: float) -> Column:
    """Return a quantile aggregate for the output of ``rank_distinct_values``.

    Uses linear interpolation at position ``probability * (n - 1)``.
    """
    position = f"({probability!r}D * (n_total - 1))"
    lower_value = f"max(value) FILTER (WHERE n_before <= floor({position}))"
    upper_value = f"max(value) FILTER (WHERE n_before <= ceil({position}))"
    return F.expr(
        f"{lower_value} + max({position} - floor({position})) * ({upper_value} - {lower_value})"
    )


def mean() -> Column:
    """Return a mean aggregate for the output of ``rank_distinct_values``."""
    return F.expr("try_divide(sum(mass), sum(n))")


def quartiles() -> list[Column]:
    """Return the ``q1``, ``median_value`` and ``q3`` aggregates for the output of ``rank_distinct_values``."""
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_value"),
        quantile(0.75).alias("q3"),
    ]


def describe(rows: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Return one row per measure with its count, mean, sample standard deviation, min, max and quartiles.

    ``measures`` maps each measure name to a SQL expression.
    """
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in measures.items()
    )
    unpivoted = rows.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    )
    sum_squared_deviations = "sum(n * pow(value - try_divide(mass_total, n_total), 2))"
    statistics = (
        rank_distinct_values(unpivoted, ["measure"], "value")
        .groupBy("measure")
        .agg(
            F.sum("n").alias("value_count"),
            mean().alias("mean_value"),
            F.expr(
                f"sqrt(try_divide({sum_squared_deviations}, sum(n) - 1)) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *quartiles(),
            F.max("value").alias("max_value"),
        )
    )
    return fill_missing_labels(statistics, "measure", list(measures), ["value_count"])


def _compute_iqr_bounds(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        ranked.groupBy(*keys)
        .agg(*quartiles())
        .selectExpr("*", f"q1 - {margin} AS low", f"q3 + {margin} AS high")
    )


def count_outliers(ranked: DataFrame) -> Column:
    """Return an aggregate that counts the ungrouped ``ranked`` values strictly outside the IQR bounds."""
    bounds = _compute_iqr_bounds(ranked, []).first()
    is_outlier = ~col("value").between(bounds.low, bounds.high)
    return coalesce(F.sum(when(is_outlier, col("n"))), lit(0))


def iqr_outliers(rows: DataFrame, value: str) -> DataFrame:
    """Return the rows strictly outside the global IQR bounds, with ``side`` set to "low" or "high"."""
    non_null_rows = materialize(rows.dropna(subset=value))
    bounds = _compute_iqr_bounds(
        rank_distinct_values(non_null_rows, [], value), []
    ).first()
    outliers = non_null_rows.filter(~col(value).between(bounds.low, bounds.high))
    return outliers.withColumn(
        "side", when(col(value) < bounds.low, "low").otherwise("high")
    )


def box_stats(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each group with non-null values.

    The whiskers are the minimum and maximum values within the IQR bounds.
    """
    ranked = rank_distinct_values(rows.dropna(subset=value), keys, value)
    values_with_bounds = join_lookup(
        ranked.select(*keys, "value", "n"), _compute_iqr_bounds(ranked, keys), keys
    )
    return values_with_bounds.groupBy(*keys).agg(
        F.sum("n").alias("value_count"),
        *(F.max(name).alias(name) for name in ("q1", "median_value", "q3")),
        F.expr("min(value) FILTER (WHERE value BETWEEN low AND high) AS lower_whisker"),
        F.expr("max(value) FILTER (WHERE value BETWEEN low AND high) AS upper_whisker"),
        F.expr("sum(if(value BETWEEN low AND high, 0, n)) AS outlier_count"),
    )
