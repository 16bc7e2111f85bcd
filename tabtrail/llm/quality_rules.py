"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tabtrail.errors import require_setting
from tabtrail.llm.columns import (
    WORD,
    transform_windows,
    let,
    coalesce_text,
    extract_words,
)


class Threshold(NamedTuple):
    """Optional inclusive bounds on a count, or on its ratio to another count."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        """Return whether a row violates the rule. A ratio with a zero denominator always passes."""
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.04),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
_REPEAT_WINDOW = 3


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Sorting by hash makes duplicates adjacent, so the cost is O(n log n)."""

    def hash_window(start: Column) -> Column:
        window_words = (words[start + offset] for offset in range(_REPEAT_WINDOW))
        return struct(xxhash64(*window_words).alias("hash"), start.alias("start"))

    def filter_repeated(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda window, i: (window["hash"] == get(windows, i - 1)["hash"])
            | (window["hash"] == get(windows, i + 1)["hash"]),
        )

    starts = let(
        sort_array(transform_windows(words, _REPEAT_WINDOW, hash_window)),
        filter_repeated,
    )["start"]
    positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(_REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(positions)))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^.*+(?<=(?:\.\.\.|…)\s{0,2})"),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Check each full text against the thresholds, with no shuffle and no Python on the executors.

    Adds the ``COUNT_COLUMNS``, ``failed_rules`` (names of the violated thresholds), ``base_failed`` (one of the
    ``BASE_THRESHOLDS`` failed; they always apply) and ``kept`` (all rules passed). Words are delimited by ASCII
    whitespace, and only lines containing a word are counted. ``n_repeat_words`` counts the words in any
    three-word window that occurs more than once in the text. Languages not covered by ``STOP_WORDS`` need
    custom ``stop_words``.

    Rows are evaluated independently, so duplicate rows and null ids pass through. Null or empty text has all-zero
    counts and fails ``too_short``. Input columns that share an output name are replaced; all others are preserved.
    """
    all_rules = (*BASE_THRESHOLDS, *thresholds)
    for rule in all_rules:
        require_setting(
            {rule.count, rule.per} <= {*COUNT_COLUMNS, None},
            f"rule {rule.name} names an unknown count",
        )

    def get_failed_rules(rules: Sequence[Threshold]) -> Column:
        return array_compact(
            array(*(when(rule.is_broken(), rule.name) for rule in rules))
        )

    text = coalesce_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        extract_words(text),
        lambda words: let(
            lines,
            lambda bound_lines: _compute_counts(text, words, bound_lines, stop_words),
        ),
    )
    # Unpack with inline() so a downstream filter on the result does not recompute the counts once per rule.
    with_counts = docs.drop(*COUNT_COLUMNS).select("*", inline(array(counts)))
    return with_counts.withColumns(
        {
            "base_failed": size(get_failed_rules(BASE_THRESHOLDS)) > 0,
            "kept": size(get_failed_rules(all_rules)) == 0,
            "failed_rules": get_failed_rules(all_rules),
        }
    )
