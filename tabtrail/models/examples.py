"""Validated, chronologically split training examples, with the scaler and vocabulary shared by the models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, count, explode, expr

from tabtrail.errors import DataValidationError
from tabtrail.models.scaling import Scaler, compute_scaling_stats
from tabtrail.operators.features import SEQUENCE_FEATURES
from tabtrail.operators.sequences import SPLITS, with_split
from tabtrail.operators.validation import require_columns

# Each category is a model output, so the number of categories is capped.
MAX_CATEGORIES = 10_000

_COLUMNS = (
    "device_id",
    "target_session_id",
    "end_time",
    "feature_vectors",
    "target_category",
    "target_features",
)


def _all_finite_sql(array_expr: str) -> str:
    # array_contains returns null instead of false when the array contains a null.
    return " AND ".join(
        f"NOT array_contains({array_expr}, double('{value}'))"
        for value in ("NaN", "Infinity", "-Infinity")
    )


def valid_window_sql(window_length: int, n_features: int) -> str:
    """Build a SQL predicate checking that ``feature_vectors`` is a finite ``window_length`` x ``n_features`` matrix."""
    has_shape = f"size(feature_vectors) = {window_length} AND forall(feature_vectors, vector -> size(vector) = {n_features})"
    return f"coalesce({has_shape} AND {_all_finite_sql('flatten(feature_vectors)')}, false)"


def compute_training_scaling_stats(
    examples: DataFrame, names: Sequence[str] = SEQUENCE_FEATURES
) -> DataFrame:
    """Run ``compute_scaling_stats`` on all window and target vectors in the training split."""
    train = examples.filter("split_name = 'train'")
    vectors = train.select(
        explode(array_append("feature_vectors", col("target_features"))).alias("vector")
    )
    return compute_scaling_stats(vectors, "vector", names)


@dataclass(frozen=True)
class SequenceDataset:
    """Sequences with a ``split_name``. Held-out rows contribute only their category names to the model."""

    rows: DataFrame
    sizes: dict[str, int]
    scaler: Scaler
    vocabulary: list[str]
    window_length: int

    @classmethod
    def prepare(
        cls,
        sequences: DataFrame,
        window_length: int = 5,
        train_percent: int = 80,
        validation_percent: int = 10,
        names: Sequence[str] = SEQUENCE_FEATURES,
    ) -> SequenceDataset:
        """Validate and split a materialized table of sequences, and fit the scaler on the training split."""
        require_columns(sequences, _COLUMNS, "the sequences")
        rows = with_split(
            sequences.select(*_COLUMNS), train_percent, validation_percent
        )
        has_target = f"size(target_features) = {len(names)} AND {_all_finite_sql('target_features')}"
        is_valid = f"{valid_window_sql(window_length, len(names))} AND {has_target} AND target_category IS NOT NULL"
        category_counts = (
            rows.groupBy("split_name", "target_category")
            .agg(count("*").alias("examples"), expr(f"count_if({is_valid}) AS sound"))
            .limit(3 * MAX_CATEGORIES + 1)
            .collect()
        )
        sizes: Counter[str] = Counter()
        for entry in category_counts:
            sizes[entry.split_name] += entry.examples
        if sizes.total() < 3:
            raise DataValidationError(
                f"training needs at least three sequences, not {sizes.total()}"
            )
        n_invalid = sizes.total() - sum(entry.sound for entry in category_counts)
        if n_invalid:
            raise DataValidationError(
                f"{n_invalid} sequences have the wrong shape or missing or non-finite values"
            )
        vocabulary = sorted({entry.target_category for entry in category_counts})
        if len(vocabulary) > MAX_CATEGORIES:
            raise DataValidationError(
                f"there are more than {MAX_CATEGORIES} target categories"
            )
        scaler = Scaler.from_table(compute_training_scaling_stats(rows, names))
        return cls(
            rows,
            {split: sizes[split] for split in SPLITS},
            scaler,
            vocabulary,
            window_length,
        )

    def split(self, name: str) -> DataFrame:
        """Return the rows of the "train", "validation" or "test" split."""
        return self.rows.filter(col("split_name") == name)
