"""Test corpus queries against their SQL equivalents, where one exists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabtrail.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose

SQL_BY_QUERY = {
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
}

# Synthetic benchmark items.
EDGE_CASE_ITEMS = [
    (10, prose(1, 14).upper()),
    (9, prose(1, 11)),
    (9, prose(1, 11)),
    (3, "one"),
    (4, None),
    (None, "end"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, id_column, rows in (
        ("documents", "doc_id", EDGE_CASE_DOCUMENTS),
        ("benchmark", "item_id", EDGE_CASE_ITEMS),
    ):
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), [id_column, "text"]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    corpus_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, corpus_dir), SQL_BY_QUERY[query], corpus_dir)
