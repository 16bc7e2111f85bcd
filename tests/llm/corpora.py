"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabtrail.sources.tables import create_local_dataframe

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "doc kept n_words n_lines runs span removed removed_lines bits block key token row place edits".split()


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate lines of random words with enough stop words to resemble English."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices("abcdefghijklé", k=6))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def generate_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    """Generate text from random fragments that affect adjacent pre-token boundaries."""
    fragments = [
        "'",
        "l",
        "ll",
        "s",
        "'re",
        "v",
        "e",
        "the",
        "ing",
        "7",
        "42",
        "!",
        "é",
        "語",
        "😀",
    ]
    fragments += ["\U00020000", "\U0001d7d8", "\ua7ce", "\U000323b0"]
    return "".join(
        rng.choices(
            [*fragments, " ", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85"],
            k=n_fragments,
        )
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r \n\n\n"),
    (4, "One"),
    (5, "Ünï ÇODE\u00a0no-break 😀😀 İ \u2028 end\x00"),
    (6, prose(1, 80)),
    (6, prose(1, 80)),
    (7, prose(1, 80)),
    (None, prose(1, 80)),
    (-8, prose(2, 60)),
    (9, prose(3, 30_000)),
    (10, "x" * 100_000),
    (11, "la " * 20_000),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding extra columns to expose column name collisions."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, optionally lowercasing ASCII letters."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
