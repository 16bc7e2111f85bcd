"""Test the five-stage corpus pipeline against reference implementations of its operators."""

from __future__ import annotations

import corpus_pipeline
from tabtrail.llm.queries import quality_verdicts
from tabtrail.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, read_rows, table
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_simhash import reference_simhash_dedup

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_pipeline_matches_chained_reference_stages(
    spark, data_dir, documents, tiktoken_ids, tmp_path
):
    passing_ids = {
        row.doc_id for row in quality_verdicts(spark, data_dir).filter("kept").collect()
    }
    docs = {
        doc_id: text
        for doc_id, text, _ in reference_line_dedup(
            [doc for doc in documents if doc[0] in passing_ids]
        )
        if text
    }
    docs = {
        doc_id: docs[doc_id]
        for doc_id, *_, is_duplicate in reference_simhash_dedup(docs.items())
        if not is_duplicate
    }
    contamination = reference_contamination(
        docs.items(), read_rows(data_dir, "benchmark", "item_id", "text")
    )
    encoded = [
        (doc_id, tiktoken_ids(docs[doc_id]))
        for doc_id, _, n_hit, _ in contamination
        if not n_hit
    ]
    corpus_pipeline.main([data_dir, f"{tmp_path}/tokens"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/tokens"),
        [(doc_id, ids, len(ids)) for doc_id, ids in encoded],
    )


def test_stages_handle_edge_cases_and_preserve_input_columns(spark, data_dir):
    benchmark_text = read_rows(data_dir, "benchmark", "text")[0][0]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (12, f"{prose(5, 60)} {benchmark_text}"),
        (13, f"own line\n{prose(1, 36)}"),
    ]
    docs_df = table(
        spark, [(*row, None) for row in rows], "doc_id long, text string, n_chars long"
    )
    expected_ids_by_stage = [
        [6, 6, 7, None, -8, 9, 12],
        [1, 2, 3, 4, 5, 6, 6, -8, 9, 10, 11, 12, 13],
        [1, 4, 5, 6, -8, 9, 10, 11, 12, 13],
        [1, 2, 3, 4, 5, 6, 6, 7, None, -8, 9, 10, 11, 13],
    ]
    for stage, ids in zip(FILTER_STAGES, expected_ids_by_stage, strict=True):
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(
            result_df.select("doc_id", "kept", "n_lines", "row"),
            [(doc_id, *["other"] * 3) for doc_id in ids],
        )
        if stage is corpus_pipeline.cut_repeated_lines:
            assert_rows(
                result_df.filter("doc_id = 13").select("text", "n_chars"),
                [("own line", 8)],
            )
    assert corpus_pipeline.encode_tokens(spark, docs_df, data_dir).count() == len(rows)


def test_rows_with_null_ids_are_filtered_independently(spark, data_dir):
    clean = prose(6, 60)
    duplicate = prose(7, 60)
    contaminated = read_rows(data_dir, "benchmark", "text")[0][0]
    docs_df = table(
        spark,
        [
            (None, clean),
            (None, clean),
            (1, duplicate),
            (None, duplicate),
            (None, contaminated),
        ],
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, data_dir)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(None, clean), (1, duplicate), (None, contaminated)],
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(spark, docs_df, data_dir)
    assert_rows(
        decontaminated_df.select("doc_id", "text"),
        [(None, clean), (None, clean), (1, duplicate), (None, duplicate)],
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    docs_df = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert (docs_df.columns, docs_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )
