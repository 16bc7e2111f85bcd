"""Deduplicate records by key, keeping the latest or earliest version."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(payload, struct(*order_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, key_cols, order_cols, max_by)


def get_earliest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_cols``."""
    return _deduplicate_by_key(df, key_cols, order_cols, min_by)
