"""Change detection for incremental updates: find the parts of the stored timelines that a new batch can affect."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_micros,
    xxhash64,
)

from tabtrail.functions.times import DAY, epoch_day
from tabtrail.operators.sessions import (
    SESSION_KEY,
    merge_spans,
    assign_session_ids,
    threshold_micros,
)
from tabtrail.operators.skew import join_lookup
from tabtrail.operators.timeline import (
    time_bucket_column,
    explode_time_buckets,
    with_time_bucket,
)
from tabtrail.sources.scratch import materialize

# The number of 64-bit words in a ``CellFilter`` bitmap. Caps the broadcast size regardless of batch size.
FILTER_WORDS = 2**18


def get_affected_cells(
    rows: DataFrame, start_col: str, end_col: str, width: int, margin: int = 0
) -> DataFrame:
    """Return the (device, time bucket) cells within ``margin`` of each row's interval. May contain duplicates."""
    return rows.select(
        "device_id",
        explode_time_buckets(
            unix_micros(start_col) - margin, unix_micros(end_col) + margin, width
        ),
    )


def within_cells(rows: DataFrame, time: str, cells: DataFrame, width: int) -> DataFrame:
    """Return the rows that fall into one of the cells from ``get_affected_cells``.

    Stored cells compress so well that Spark would auto-broadcast millions of them, hence the sort-merge join hint.
    """
    join_keys = ["device_id", time_bucket_column(width)]
    return join_lookup(
        with_time_bucket(rows, time, width), cells.hint("merge"), join_keys, "left_semi"
    ).select(*rows.columns)


class CellFilter:
    """A bounded-size Bloom filter over the cells from ``get_affected_cells`` that prefilters rows without a shuffle.

    There are no false negatives. The false positive rate grows with the number of cells.
    """

    def __init__(self, cells: DataFrame, width: int):
        cell_hash = xxhash64(col("device_id").cast("bigint"), time_bucket_column(width))
        self._word = pmod(shiftright(cell_hash, 6), lit(FILTER_WORDS))
        self._bit = call_function(
            "shiftleft", lit(1).cast("bigint"), cell_hash.bitwiseAND(63).cast("int")
        )
        self._words = materialize(
            cells.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bit).alias("_bits")
            )
        )
        self._width = width

    def thin(self, rows: DataFrame, time: str) -> DataFrame:
        """Return the rows whose ``time`` may fall into one of the cells."""
        hashed_df = with_time_bucket(rows, time, self._width).withColumns(
            {"_own_word": self._word, "_bit": self._bit}
        )
        is_bit_set = expr("_own_word = _word AND (_bits & _bit) <> 0")
        return hashed_df.join(broadcast(self._words), is_bit_set, "left_semi").select(
            *rows.columns
        )


def expand_days(days: Collection[int], margin: int) -> set[int]:
    """Return all days within ``margin`` microseconds of any of the given days."""
    margin_days = math.ceil(margin / DAY)
    return {
        day + offset for day in days for offset in range(-margin_days, margin_days + 1)
    }


def explode_session_cells(width: int) -> Column:
    """Return a generator expression that emits one row per time bucket a session overlaps."""
    return explode_time_buckets(
        unix_micros("session_start"), unix_micros("session_end"), width
    )


def collect_session_days(sessions: DataFrame) -> set[int]:
    """Collect the distinct epoch days that the sessions overlap. The result size is bounded by the date range."""
    days_df = sessions.select(
        explode(sequence(epoch_day("session_start"), epoch_day("session_end")))
    )
    return {day for (day,) in days_df.distinct().collect()}


def merge_sessions(
    stored_sessions: DataFrame, new_spans: DataFrame, inactivity_minutes: float
) -> DataFrame:
    """Merge new spans from ``aggregate_activity_spans`` into each device's stored sessions.

    New events can only create, extend or merge sessions, so the stored bounds are enough and no stored event is
    read. Each output session has a ``has_new_events`` flag and the ``stored_starts`` of the sessions merged into it.
    """
    width = threshold_micros(inactivity_minutes)
    new_bounds = merge_spans(
        with_time_bucket(new_spans, "span_start", width),
        ["device_id", time_bucket_column(width)],
    )
    stored_bounds = stored_sessions.select(
        "device_id", "session_start", "session_end", "event_count"
    )
    all_bounds = stored_bounds.withColumn(
        "stored_start", col("session_start")
    ).unionByName(new_bounds, allowMissingColumns=True)
    return merge_spans(
        assign_session_ids(
            all_bounds.withColumnsRenamed(
                {"session_start": "span_start", "session_end": "span_end"}
            ),
            width,
        ),
        SESSION_KEY,
        expr("bool_or(stored_start IS NULL) AS has_new_events"),
        collect_list("stored_start").alias("stored_starts"),
    )


def get_replaced_sessions(merged_sessions: DataFrame) -> DataFrame:
    """Return the device and start time of each stored session that was merged into one that starts earlier."""
    return merged_sessions.selectExpr(
        "device_id",
        "explode(array_remove(stored_starts, session_start)) AS session_start",
    )
