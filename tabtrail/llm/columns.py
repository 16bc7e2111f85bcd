"""Column expressions for text and for arrays of half-open spans with the fields ``start`` and ``end``."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into the lambda of a higher-order function, where it would be
    re-evaluated for every element. Binding the value to a lambda argument prevents that.
    """
    return transform(array(value), lambda x: func(x))[0]


def coalesce_text(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(col("doc_id").cast("long"), coalesce_text().alias("text"))


def document_key() -> Column:
    """Build a non-null key for joining and ordering documents.

    Rows with a null id sort last, and rows that share an id have the same key only if their texts are equal.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64(coalesce_text()).alias("version"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all words matching ``pattern``. By default, words are delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def transform_windows(
    items: Column, width: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the zero-based start index of each sliding window of ``width`` items."""
    first_items = F.slice(items, 1, greatest(size(items) - width + 1, lit(0)))
    return transform(first_items, lambda _, start: func(start))


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def coalesce_spans(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans, array().cast("array<struct<start:int,end:int>>"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently. A new span begins exactly where a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), lambda ends: merge(starts, ends)),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps that sorted, disjoint spans leave in ``[0, length)``. Some gaps may be empty."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def with_merged_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's merged spans as ``output_col``, given ``spans`` with ``doc`` (document key) and ``span``."""
    spans_by_doc = spans.groupBy("doc").agg(
        merge_spans(collect_set("span")).alias("runs")
    )
    packed = spans_by_doc.select(struct("doc", "runs").alias(output_col))
    joined = docs.drop(output_col).join(
        packed, document_key() == col(output_col)["doc"], "left"
    )
    return joined.withColumn(output_col, coalesce_spans(col(output_col)["runs"]))
