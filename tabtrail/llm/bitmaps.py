"""Bitmap filters over 64-bit hashes that drop most non-matching rows before a shuffle join.

A bitmap has no false negatives and uses at most 32 MB. A saturated bitmap yields more false positives, which
adds work to the downstream join but does not affect the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, call_function, get, getbit, lit, shiftright

MAX_BITS = 2**28


def _place(hashed: Column, cells: int) -> tuple[Column, Column]:
    return shiftright(hashed, 6).bitwiseAND(cells - 1).cast("int"), hashed.bitwiseAND(
        63
    ).cast("int")


def build_bitmap(
    materialized_df: DataFrame, hashed: Column, bits_per_row: int
) -> np.ndarray:
    """Build a bitmap of row hashes. Below the size cap, the false positive rate is about ``1 / bits_per_row``."""
    bitmap = np.zeros(
        min(64 << (materialized_df.count() * bits_per_row // 64).bit_length(), MAX_BITS)
        // 64,
        np.int64,
    )
    word_idx, bit = _place(hashed, len(bitmap))
    words = (
        materialized_df.groupBy(word_idx)
        .agg(bit_or(call_function("shiftleft", lit(1).cast("long"), bit)))
        .toArrow()
    )
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap


def probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes whose bits are set in the bitmap."""
    return np.flatnonzero(
        bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1
    )


def bitmap_might_contain(
    spark: SparkSession, bitmap: np.ndarray, hashed: Column
) -> Column:
    """Return a bitmap membership predicate that Spark can apply before computing expensive columns."""
    word_idx, bit = _place(hashed, len(bitmap))
    return (
        getbit(
            get(
                spark.createDataFrame(pa.table({"cells": [bitmap]})).scalar(), word_idx
            ),
            bit,
        )
        == 1
    )
