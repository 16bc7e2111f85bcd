"""Data quality checks that fail a job early on invalid data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tabtrail.errors import DataValidationError


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise an error listing any missing columns. Only inspects the schema."""
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise DataValidationError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def require_non_empty(df: DataFrame, table_name: str) -> None:
    """Raise if the table is empty."""
    if df.isEmpty():
        raise DataValidationError(f"{table_name} is empty")


def require_non_null(
    df: DataFrame,
    columns: Sequence[str],
    table_name: str,
    weight_expr: str = "1",
    **metrics: Column,
) -> Row:
    """Raise if the table is empty or ``columns`` are missing or contain nulls. Counts are weighted by ``weight_expr``.

    Return ``row_count`` and any additional aggregate ``metrics``, all computed in a single scan.
    """
    require_columns(df, columns, table_name)
    stats = df.agg(
        expr(f"sum({weight_expr}) AS row_count"),
        array(
            *(
                expr(f"sum(if({column} IS NULL, 0, {weight_expr}))")
                for column in columns
            )
        ).alias("filled"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).first()
    if not stats.row_count:
        raise DataValidationError(f"{table_name} is empty")
    null_counts = {
        column: stats.row_count - non_null
        for column, non_null in zip(columns, stats.filled, strict=True)
    }
    violations = [
        f"{count} rows without a valid {column}"
        for column, count in null_counts.items()
        if count
    ]
    if violations:
        raise DataValidationError(f"{table_name} has {' and '.join(violations)}")
    return stats


def count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row with the total, null-key and duplicate-key row counts."""
    has_null = " OR ".join(f"{column} IS NULL" for column in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            f"coalesce(sum(copies) FILTER (WHERE {has_null}), 0) AS null_keys",
            "coalesce(sum(copies - 1), 0) AS repeated_keys",
        )
    )


def require_unique_key(df: DataFrame, key_cols: Sequence[str], table_name: str) -> int:
    """Raise on null or duplicate keys; otherwise return the row count."""
    stats = count_key_violations(df, key_cols).first()
    if stats.null_keys or stats.repeated_keys:
        raise DataValidationError(
            f"{table_name} has {stats.null_keys} null and {stats.repeated_keys} repeated values of ({', '.join(key_cols)})"
        )
    return stats.row_count
