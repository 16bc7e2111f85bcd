"""Test quality rules against pure-Python reference metrics and the quality labels."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tabtrail.errors import SettingError
from tabtrail.llm.columns import WORD
from tabtrail.llm.quality_rules import Threshold, apply_quality_rules
from tabtrail.llm.queries import quality_verdicts
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    get_physical_plan,
    prose,
    read_rows,
    split_words,
    table,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_corpus_metrics_match_reference_and_verdicts_match_labels(
    spark, data_dir, documents
):
    results = quality_verdicts(spark, data_dir).collect()
    assert_rows(
        [row[: len(BASE_COLUMNS)] for row in results],
        [reference_quality_metrics(*doc) for doc in documents],
    )
    quality_by_id = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    matches = [
        row.kept == quality_by_id[row.doc_id]
        for row in results
        if row.doc_id in quality_by_id and row.n_words >= 50
    ]
    assert sum(matches) >= 0.99 * len(matches)
    assert not any(row.kept and row.base_failed for row in results)


def test_handles_edge_cases_and_empty_input(spark):
    result_df = apply_quality_rules(table(spark, EDGE_CASE_DOCUMENTS))
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [reference_quality_metrics(*doc) for doc in EDGE_CASE_DOCUMENTS],
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert apply_quality_rules(table(spark, [])).count() == 0


def test_reports_failed_rules_by_name(spark):
    lines = prose(1, 120).split("\n")
    cases = {
        "": prose(1, 50),
        "too_short": prose(1, 49),
        "symbols": prose(1, 100) + "#" * 11,
        "word_length": prose(1, 60) + "z" * 600,
        "stop_words": " ".join(f"word{i}" for i in range(60)),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}...\r" for line in lines),
        "duplicate_lines": "\n".join(lines + ["again"] * 13),
        "repeated_words": " ".join(lines + lines[:4]),
    }
    result_df = apply_quality_rules(
        table(spark, list(cases.items()), "name string, text string")
    )
    assert {row.name: ",".join(row.failed_rules) for row in result_df.collect()} == {
        name: name for name in cases
    }


def test_thresholds_are_inclusive_and_configurable(spark):
    docs_df = table(spark, [(1, prose(1, 100) + "#" * 10), (2, prose(1, 101))])
    assert_rows(
        apply_quality_rules(docs_df).select("doc_id", "kept"), [(1, True), (2, True)]
    )
    result_df = apply_quality_rules(
        docs_df, [Threshold("too_long", "n_words", at_most=100)]
    )
    assert_rows(result_df.select("doc_id", "kept"), [(1, True), (2, False)])
    with pytest.raises(SettingError, match="unknown count"):
        apply_quality_rules(docs_df, [Threshold("odd", "n_vowels", at_most=1)])


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, data_dir):
    plan = get_physical_plan(quality_verdicts(spark, data_dir).filter("kept"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(f"{WORD}, 0)") == 1
