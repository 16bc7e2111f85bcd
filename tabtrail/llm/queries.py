"""Predefined ``(spark, data_dir)`` queries that run each corpus operator over a full table.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``NAME.parquet``. The DuckDB statement after a query
is a reference implementation that returns the same rows, provided each id maps to a single text.
"""

from __future__ import annotations

import math
import os
import string

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
)

from tabtrail.errors import require_setting
from tabtrail.llm.bpe import decode_documents, encode_documents, load_vocabulary
from tabtrail.llm.columns import coalesce_text, select_texts
from tabtrail.llm.decontamination import PLAIN_WORD, find_contamination
from tabtrail.llm.extraction import extract_main_text
from tabtrail.llm.importance import fit_log_ratios, resample, select_target_documents
from tabtrail.llm.line_dedup import remove_repeated_lines, repeated_line_edits
from tabtrail.llm.quality_rules import apply_quality_rules
from tabtrail.llm.simhash import simhash_groups
from tabtrail.llm.substring_dedup import remove_repeated_substrings
from tabtrail.llm.token_counts import apply_edits, count_tokens
from tabtrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    compute_host_reputations,
    url_path,
)
from tabtrail.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Broadcast:
    """Load the byte-level vocabulary from a directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_setting(
        bool(tokenizer_dir),
        f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
    )
    return load_vocabulary(spark, f"{tokenizer_dir}/{VOCABULARY_FILE}")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for a high-quality target, and whether resampling selects it.

    The sampling fraction is the share of labelled documents that are high quality. Toxic documents are excluded
    from the target, but this is not a toxicity filter: a few insults barely lower the weight of fluent text.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = select_target_documents(
        docs, labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    )
    (sample_fraction,) = labels.agg(coalesce(avg("quality"), lit(1.0))).first()
    return resample(
        docs, fit_log_ratios(target, docs), math.ceil(sample_fraction * docs.count())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    verdicts = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document. Null text becomes empty."""
    cleaned = remove_repeated_lines(
        select_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS three
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), ranked AS (
    SELECT *, regexp_matches(coalesce(three, ''), '[^\pZ\x09-\x0D\x1C-\x1F\x85]')
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id NULLS LAST, place) > 1 AS is_later
    FROM windows
), remaining AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS rest,
        count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
    FROM (SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed FROM ranked)
    GROUP BY doc_id
)
SELECT d.doc_id, rest AS text, if(d.text <> '', n_lines, 0) AS n_lines, n_removed_lines
FROM documents d JOIN remaining r ON d.doc_id IS NOT DISTINCT FROM r.doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component, linking at Hamming distance <= 2."""
    return simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using the rules and falling back to host reputation.

    A page's path ends with the id of the document it displays. The page counts as bad if that document is
    labelled low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        url_path(coalesce_text("url")), r"/(\d+)(?:\.html|/)?$", 1
    ).try_cast("long")
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = labelled.select(
        "url", ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    )
    verdicts = filter_urls(pages, compute_host_reputations(pages, outcomes), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(spark)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_after_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts before and after line deduplication, and how much text was re-encoded."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_multilingual_vocabulary(spark)
    edited = apply_edits(
        count_tokens(docs, vocabulary), repeated_line_edits(docs), vocabulary
    )
    return edited.select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_after"),
        "n_edits",
        "n_reencoded_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_CASE_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS_SQL = f"regexp_extract_all({_LOWER_CASE_SQL}, '{PLAIN_WORD}')"
_TEN_WORD_WINDOWS_SQL = """
SELECT id, n_words, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) ten
FROM (SELECT DISTINCT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {})
"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id AS id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id AS id, {_PLAIN_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT id AS item_id, len(ten) AS size, array_to_string(ten, ' ') AS phrase
    FROM ({_TEN_WORD_WINDOWS_SQL.format("items")}) WHERE len(ten) = least(n_words, 10)
), stretches AS (
    SELECT id AS doc_id, place, array_to_string(ten[:size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ({_TEN_WORD_WINDOWS_SQL.format("docs")}))
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT *, unnest(range(place, place + size)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, h.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits h ON id IS NOT DISTINCT FROM h.doc_id
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
