"""Line deduplication: keep only the first occurrence in the corpus of each window of consecutive lines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from tabtrail.errors import require_setting
from tabtrail.llm.batches import slice_batches, to_python_strings
from tabtrail.llm.columns import (
    total_span_length,
    document_key,
    complement_spans,
    let,
    merge_spans,
    coalesce_text,
    span,
    with_merged_spans,
)
from tabtrail.sources.scratch import materialize

WINDOW_LINES = 3

_WINDOW_SCHEMA = "doc struct<id:long,version:long>, digest binary, line long, start long, end long, n_chars long"


def _iter_line_windows(
    text: str, window_lines: int
) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Yield ``(digest, line, start, end, n_chars)`` for each non-blank window of lines.

    Offsets are in code points and assume that every line, including the last, ends with a newline.
    """
    lines = text.split("\n")
    offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
    for line_index, (start, end) in enumerate(
        zip(offsets, offsets[window_lines:], strict=False)
    ):
        window = text[start : end - 1]
        if window and not window.isspace():
            yield xxhash.xxh3_128_digest(window.encode()), line_index, start, end, len(
                text
            )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return every occurrence of each window except the first.

    First occurrences are aggregated map-side before the shuffle. Both sides of the join are materialized,
    which lets Spark split the skewed partition of a window that appears in a large share of the corpus.
    """
    require_setting(window_lines >= 1, "a window needs at least one line")

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            records = [
                (i, *window)
                for i, text in enumerate(to_python_strings(batch["text"]))
                for window in _iter_line_windows(text, window_lines)
            ]
            if records:
                row_indices, *columns = map(pa.array, zip(*records, strict=True))
                col_names = ["doc", "digest", "line", "start", "end", "n_chars"]
                yield pa.record_batch(
                    [batch["doc"].take(row_indices), *columns], col_names
                )

    keyed_docs = docs.select(document_key().alias("doc"), coalesce_text().alias("text"))
    windows = materialize(keyed_docs.mapInArrow(hash_windows, _WINDOW_SCHEMA))
    position = struct("doc", "line")
    first_occurrences = windows.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    duplicate_digests = materialize(
        first_occurrences.filter(col("copies") > 1).drop("copies")
    )
    return windows.join(duplicate_digests, "digest").filter(position > col("first"))


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line in a window of ``window_lines`` lines that duplicates an earlier window.

    Lines are split on ``\\n`` and compared exactly, using a 128-bit hash of the window. Windows overlap and are
    evaluated on the original input. "Earlier" means under a smaller ``doc_id`` or earlier in the same text.
    Replaces ``text`` with the remaining lines, and adds ``n_lines``, ``n_removed_lines`` and ``removed_lines``
    (merged spans of zero-based line numbers).

    Every row is returned, even if its text becomes empty. Null texts, texts with too few lines and whitespace-only
    windows are left unchanged. Duplicate rows count as one document and get the same result; rows with a null id
    sort last, and different texts with the same id are ordered by their hash. Input columns that share a name with
    an output column are overwritten; all others are preserved.
    """
    duplicates = _find_duplicate_windows(docs, window_lines)
    spans = duplicates.select(
        "doc", span(col("line"), col("line") + window_lines).alias("span")
    )
    removed_spans = col("removed_lines")
    lines = split(coalesce_text(), "\n")
    remaining_segments = let(
        lines,
        lambda doc_lines: transform(
            complement_spans(removed_spans, size(doc_lines)),
            lambda gap: F.slice(doc_lines, gap["start"] + 1, gap["end"] - gap["start"]),
        ),
    )
    return with_merged_spans(docs, spans, "removed_lines").withColumns(
        {
            "text": when(
                size(removed_spans) > 0, array_join(flatten(remaining_segments), "\n")
            ).otherwise(col("text")),
            "n_lines": when(coalesce_text() == "", 0)
            .otherwise(size(lines))
            .cast("long"),
            "n_removed_lines": total_span_length(removed_spans),
        }
    )


def repeated_line_edits(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the deletions that ``remove_repeated_lines`` would make, as edits.

    Each edit has ``doc_id``, ``start``, ``end`` and an empty ``replacement``. Offsets are in code points. No text
    is shuffled.
    """
    duplicates = _find_duplicate_windows(docs, window_lines)
    removed_spans = merge_spans(collect_set(span(col("start"), col("end"))))
    merged = (
        duplicates.groupBy("doc", "n_chars")
        .agg(removed_spans.alias("runs"))
        .select("doc", "n_chars", inline("runs"))
    )
    # The last line has no trailing newline, so remove the newline before the span instead.
    newline_shift = (col("end") > col("n_chars")).cast("int")
    return merged.select(
        col("doc.id").alias("doc_id"),
        greatest(col("start") - newline_shift, lit(0)).alias("start"),
        (col("end") - newline_shift).alias("end"),
        lit("").alias("replacement"),
    )
