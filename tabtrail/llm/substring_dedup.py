"""Exact substring deduplication using one suffix array per shard.

``passages`` co-locates all occurrences of each repeated substring in one shard. Within a shard, the Burrows-Wheeler
transform groups suffixes that share a prefix of the minimum length, which identifies the first document containing
each window. The window is removed from all later documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
)

from tabtrail.errors import require_setting
from tabtrail.llm.batches import (
    to_list_array,
    concat_ranges,
    find_run_boundaries,
    to_utf8_buffers,
)
from tabtrail.llm.burrows_wheeler import min_by_substring
from tabtrail.llm.columns import (
    MAX_DOC_ID,
    total_span_length,
    complement_spans,
    let,
    span,
    select_texts,
    with_merged_spans,
)
from tabtrail.llm.passages import (
    HOT_ANCHOR_THRESHOLD,
    estimate_group_count,
    build_routed_passages,
)
from tabtrail.sources.scratch import materialize

MIN_BYTES = 50
SHARD_BYTES = 1 << 18

_ORIGIN_SCHEMA = (
    "digest binary, origins array<struct<start:long,end:long,first_id:long>>"
)


def _find_span_origins(passages: DataFrame, length: int) -> DataFrame:
    """Return each distinct passage's window spans, with the minimum id of any document containing those windows."""

    def index_shard(shard: pa.Table) -> pa.Table:
        data, offsets = to_utf8_buffers(shard["passage"].combine_chunks())
        window_counts = np.diff(offsets) - length + 1
        windows = concat_ranges(offsets[:-1], window_counts)
        rows = np.repeat(np.arange(shard.num_rows), window_counts)
        doc_ids = np.full(len(data), MAX_DOC_ID)
        doc_ids[windows] = shard["first_id"].to_numpy()[rows]
        min_ids = min_by_substring(data, doc_ids, length)[windows]
        bounds = find_run_boundaries(rows, min_ids)
        run_starts = bounds[:-1]
        starts = windows[run_starts] - offsets[rows[run_starts]]
        fields = [starts, starts + np.diff(bounds) + length - 1, min_ids[run_starts]]
        origins = pa.StructArray.from_arrays(fields, ["start", "end", "first_id"])
        return pa.table(
            {
                "digest": shard["digest"],
                "origins": to_list_array(
                    find_run_boundaries(rows[run_starts]), origins
                ),
            }
        )

    shard_count = estimate_group_count(passages, "passage", SHARD_BYTES)
    distinct_passages = passages.groupBy("route", "digest", "passage").agg(
        F.min("first_id").alias("first_id")
    )
    sharded = distinct_passages.withColumn(
        "route", pmod(xxhash64("route"), lit(shard_count))
    )
    return sharded.groupBy("route").applyInArrow(index_shard, _ORIGIN_SCHEMA)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove byte spans. Binary/string casts skip validation, so ``array_join`` can join partial characters."""
    gaps = complement_spans(spans, F.length(data))
    parts = transform(
        gaps,
        lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_from: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove each UTF-8 byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never span documents. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal spans of byte offsets) and ``kept``. ``kept`` is
    binary because a span boundary may fall inside a character. ``crowded_from`` is the hot-anchor threshold and
    affects only the execution plan.

    Null text is treated as empty. Repeats within the same id are not removed, so duplicate rows get the same result.
    Null ids sort last. Other columns are ignored.
    """
    require_setting(min_bytes >= 2, "min_bytes must be at least 2")
    require_setting(crowded_from >= 2, "crowded_from must be at least 2")
    texts = select_texts(docs)
    passages = materialize(build_routed_passages(texts, min_bytes, crowded_from))
    origins = materialize(_find_span_origins(passages, min_bytes))

    occurrence = col("holder")
    origin = col("origin")
    occurrences = passages.join(origins, "digest").select(
        "origins", explode("holders").alias("holder")
    )
    duplicates = occurrences.select(
        occurrence, explode("origins").alias("origin")
    ).filter(origin["first_id"] < occurrence["id"])
    spans = duplicates.select(
        occurrence.dropFields("start").alias("doc"),
        span(
            occurrence["start"] + origin["start"], occurrence["start"] + origin["end"]
        ).alias("span"),
    )
    return with_merged_spans(texts, spans, "removed").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        "removed",
        let(
            col("text").cast("binary"), lambda data: _remove_spans(data, col("removed"))
        ).alias("kept"),
    )
