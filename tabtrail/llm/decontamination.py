"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains all
but ``x`` of them must contain at least one of any ``x + 1``. The join therefore only needs the window's prefix:
the ``x + 1`` shingles with the lowest corpus frequency. Candidates must pass a length filter and a position
filter (the window must fit on both sides of the shared shingle), and are then verified by exact word comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    split,
)

from tabtrail.errors import require_setting
from tabtrail.llm.batches import slice_batches
from tabtrail.llm.bitmaps import build_bitmap, probe_bitmap
from tabtrail.llm.columns import (
    ascii_lower,
    total_span_length,
    document_key,
    transform_windows,
    let,
    merge_spans,
    coalesce_text,
    coalesce_spans,
    span,
    select_texts,
    extract_words,
)
from tabtrail.llm.ngrams import TokenizedBatch
from tabtrail.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Matches digits, a to z and all non-ASCII characters: the regex equivalent of ``TokenizedBatch.scan``.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FILTER_BITS_PER_TOKEN = 2**12
_PROBE_SCHEMA = "doc_id long, doc struct<id:long,version:long>, n_words long, token long, position long, context binary"


@dataclass(frozen=True)
class ShingleFilter:
    """Broadcast bitmap filter that drops most non-benchmark shingles before the shuffle."""

    bitmap: Broadcast
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> ShingleFilter:
        """Build a filter from a materialized DataFrame with ``token`` and ``width`` columns."""
        (widths,) = shingles.agg(collect_set("width")).first()
        bitmap = build_bitmap(shingles, col("token"), _FILTER_BITS_PER_TOKEN)
        return cls(shingles.sparkSession.sparkContext.broadcast(bitmap), tuple(widths))

    def sift(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and tokens of candidate shingles. False positives are possible."""
        candidates = [np.empty((2, 0), np.int64)]
        for start_indices, hashes in map(words.ngrams, self.widths):
            tokens = hashes.view(np.int64)
            passed = probe_bitmap(self.bitmap.value, tokens)
            candidates.append(np.stack([start_indices[passed], tokens[passed]]))
        start_indices, tokens = np.concatenate(candidates, axis=1)
        return start_indices, tokens


def extract_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` and ``window`` (space-joined words). A short item yields one window."""

    def build_windows(words: Column) -> Column:
        width = least(F.size(words), lit(window_words))
        return transform_windows(
            words,
            width,
            lambda start: array_join(F.slice(words, start + 1, width), " "),
        )

    words = extract_words(ascii_lower(coalesce_text()), PLAIN_WORD)
    return items.select(
        "item_id", explode(let(words, build_windows)).alias("window")
    ).distinct()


def _extract_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "window"):
            words = TokenizedBatch.scan(batch["window"])
            word_counts = np.diff(words.bounds)
            for width in range(1, shingle_words + 1):
                start_indices, hashes = words.ngrams(width)
                width_mask = (
                    np.minimum(word_counts[words.rows[start_indices]], shingle_words)
                    == width
                )
                row_indices = words.rows[start_indices[width_mask]]
                yield pa.record_batch(
                    {
                        "window": batch["window"].take(row_indices),
                        "size": word_counts[row_indices],
                        "width": np.full(len(row_indices), width),
                        "offset": start_indices[width_mask] - words.bounds[row_indices],
                        "token": hashes[width_mask].view(np.int64),
                    }
                )

    schema = "window string, size long, width long, offset long, token long"
    return windows.select("window").distinct().mapInArrow(hash_shingles, schema)


def _count_shingle_frequencies(
    texts: DataFrame, shingle_filter: ShingleFilter
) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, counts = np.unique(
                shingle_filter.sift(TokenizedBatch.scan(batch["text"]))[1],
                return_counts=True,
            )
            yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = texts.select("text").mapInArrow(count_tokens, "token long, n long")
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles and add ``needed``, the minimum shingle overlap for a match."""
    n_shingles = col("size") - col("width") + 1
    min_overlap = ceil(F.round(n_shingles * min_containment, 9))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    ranked = shingles.join(frequencies, "token", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter(col("rank") <= n_shingles - min_overlap + 1).select(
        *shingles.columns, min_overlap.alias("needed")
    )


def _build_probes(
    texts: DataFrame, shingle_filter: ShingleFilter, context_words: int
) -> DataFrame:
    """Emit a null-token row per text and a row per candidate shingle with up to ``context_words`` words per side."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedBatch.scan(batch["text"])
            start_indices, tokens = shingle_filter.sift(words)
            row_indices = words.rows[start_indices]
            context_starts = words.starts[
                np.maximum(start_indices - context_words, words.bounds[row_indices])
            ]
            context_ends = words.ends[
                np.minimum(
                    start_indices + context_words, words.bounds[row_indices + 1] - 1
                )
            ]
            shingle_cols = {
                "token": pa.array(tokens),
                "position": pa.array(start_indices - words.bounds[row_indices]),
                "context": pa.array(
                    [
                        words.data[a:b]
                        for a, b in zip(context_starts, context_ends, strict=True)
                    ],
                    pa.binary(),
                ),
            }
            doc_cols = {
                "doc_id": batch["doc_id"],
                "doc": batch["doc"],
                "n_words": pa.array(np.diff(words.bounds)),
            }
            yield pa.record_batch(
                doc_cols
                | {
                    name: pa.nulls(batch.num_rows, shingle_cols[name].type)
                    for name in shingle_cols
                }
            )
            yield pa.record_batch(
                {name: column.take(row_indices) for name, column in doc_cols.items()}
                | shingle_cols
            )

    return texts.withColumn("doc", document_key()).mapInArrow(
        scan_batches, _PROBE_SCHEMA
    )


def _find_window_matches(
    probes: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Return verified matches as ``doc``, ``window`` and the ``span`` of document words that match the window."""
    size = col("size").cast("int")
    width = col("width").cast("int")
    start = col("position") - col("offset")
    length_filter = col("n_words") >= size
    position_filter = start.between(0, col("n_words") - size)
    candidates = probes.join(prefixes, "token").filter(length_filter & position_filter)

    def count_overlap(doc_words: Column, item_words: Column) -> Column:
        matches = transform_windows(
            doc_words,
            width,
            lambda i: F.slice(doc_words, i + 1, width)
            == F.slice(item_words, i + 1, width),
        )
        return F.size(F.filter(matches, lambda is_match: is_match))

    context_offset = greatest(
        least("position", lit(context_words)) - col("offset"), lit(0)
    ).cast("int")
    candidate_words = F.slice(
        extract_words(col("context").cast("string"), PLAIN_WORD),
        context_offset + 1,
        size,
    )
    overlap = let(
        candidate_words,
        lambda doc_words: let(
            split("window", " "),
            lambda item_words: count_overlap(doc_words, item_words),
        ),
    )
    verified = candidates.filter(overlap >= col("needed"))
    return verified.select("doc", "window", span(start, start + size).alias("span"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find windows of benchmark ``items`` (``item_id``, ``text``) in documents without shuffling full texts.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window matches a
    document span of the same length that contains at least ``min_containment`` of its shingles at the same
    offsets; a value of 1 requires identical words. Returns one row per input row: ``doc_id``, ``n_words``,
    ``hit_words`` (merged spans of zero-based word indices), ``n_hit``, ``item_ids`` (sorted) and ``contaminated``.

    Null and empty texts have no words, so they never match. Duplicate documents get the same result, with or
    without an id. Duplicate items count once, and an item with a null id still matches but is omitted from
    ``item_ids``. Other columns are ignored.
    """
    require_setting(
        1 <= shingle_words <= window_words, "a window must hold at least one shingle"
    )
    require_setting(
        0 < min_containment <= 1, "min_containment must be above 0 and at most 1"
    )
    texts = select_texts(docs)
    context_words = window_words - 1
    windows = materialize(extract_item_windows(items, window_words))
    shingles = materialize(_extract_shingles(windows, shingle_words))
    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            materialize(_count_shingle_frequencies(texts, ShingleFilter.of(shingles))),
            min_containment,
        )
    )
    probes = materialize(
        _build_probes(texts, ShingleFilter.of(prefixes), context_words)
    )

    hits = _find_window_matches(probes, prefixes, context_words).join(windows, "window")
    hits_by_doc = hits.groupBy("doc").agg(
        merge_spans(collect_set("span")).alias("runs"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    hit_spans = coalesce_spans(col("runs"))
    documents = probes.filter(col("token").isNull()).select("doc_id", "doc", "n_words")
    return documents.join(hits_by_doc, "doc", "left").select(
        "doc_id",
        "n_words",
        hit_spans.alias("hit_words"),
        total_span_length(hit_spans).alias("n_hit"),
        coalesce("items", array()).alias("item_ids"),
        (F.size(hit_spans) > 0).alias("contaminated"),
    )
