"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All
stages except the last preserve their input columns, regardless of name, and all accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tabtrail.llm.bpe import encode_documents
from tabtrail.llm.columns import MAX_DOC_ID, coalesce_text
from tabtrail.llm.decontamination import find_contamination
from tabtrail.llm.line_dedup import remove_repeated_lines
from tabtrail.llm.quality_rules import apply_quality_rules
from tabtrail.llm.queries import read_corpus_table, load_multilingual_vocabulary
from tabtrail.llm.simhash import simhash_groups
from tabtrail.session import build_session
from tabtrail.sources.scratch import materialize, scratch_scope


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and pack the rest of the row into a struct so operators cannot overwrite its columns."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return packed_df.withColumn("row", col("row").withField("text", lit("")))


def _unpack_row(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _doc_id_or_hash() -> Column:
    """Return ``doc_id``, or a text hash above 2**62 if null, so such rows are evaluated separately and sort last."""
    return coalesce(
        col("doc_id").cast("long"),
        MAX_DOC_ID - shiftrightunsigned(xxhash64(coalesce_text()), 2),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return _unpack_row(apply_quality_rules(_pack_row(docs)).filter("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and drop documents that lose all their lines.

    ``n_chars`` is recomputed if present. A null text, null ID or duplicate row does not by itself cause a row
    to be dropped.
    """
    n_removed = col("n_removed_lines")
    cleaned_df = _unpack_row(
        remove_repeated_lines(_pack_row(docs)).filter(
            (n_removed == 0) | (n_removed < col("n_lines"))
        )
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the lowest ID.

    Null and empty texts form one group. Rows that share an ID are reduced to one. A row with a null ID is kept
    only if every ID in its group is null.
    """
    keyed_df = _pack_row(docs).withColumn("doc_id", _doc_id_or_hash())
    retained_ids = materialize(
        simhash_groups(keyed_df).filter(~col("is_duplicate")).select("doc_id")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return _unpack_row(
        keyed_df.join(retained_ids, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item.

    Null and empty texts are kept. Rows that share an ID are dropped together; null-ID rows are evaluated separately.
    """
    keyed_df = _pack_row(docs).withColumn("doc_id", _doc_id_or_hash())
    contamination_df = find_contamination(
        keyed_df, read_corpus_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = materialize(
        contamination_df.filter("contaminated").select("doc_id")
    )
    return _unpack_row(keyed_df.join(contaminated_ids, "doc_id", "left_anti"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. Null text produces no tokens."""
    encoded_df = encode_documents(docs, load_multilingual_vocabulary(spark))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token IDs for the documents that pass all stages. Each stage's output is materialized as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
