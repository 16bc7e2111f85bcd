"""Standardisation of feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit, posexplode

from tabtrail.errors import DataValidationError
from tabtrail.functions.vectors import as_vector, standardize_exprs
from tabtrail.sources import files


def compute_scaling_stats(
    df: DataFrame, vector_col: Column | str, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and scale: the population standard deviation, or 1 for a constant feature.

    Spark ML's scaler divides by the sample standard deviation, which would leave the variance just below 1.
    """
    is_constant = "max(x) - min(x) <= 1e-12 * max(abs(x))"
    return (
        df.select(posexplode(vector_col).alias("feature_index", "x"))
        .groupBy("feature_index")
        .agg(
            expr(f"if({is_constant}, min(x), avg(x)) AS feature_mean"),
            expr(f"if({is_constant}, 1D, stddev_pop(x)) AS feature_scale"),
        )
        .withColumn("feature", get(lit(list(feature_names)), "feature_index"))
        .select("feature_index", "feature", "feature_mean", "feature_scale")
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the name, mean and scale of each feature."""

    names: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Build a scaler from the output of ``compute_scaling_stats``."""
        rows = sorted(stats_df.collect())
        if not rows:
            raise DataValidationError("there are no rows to fit the scaling on")
        _, feature_names, means, scales = map(list, zip(*rows, strict=True))
        return cls(feature_names, means, scales)

    @classmethod
    def fit(cls, df: DataFrame, feature_names: Sequence[str]) -> Scaler:
        """Fit a scaler on the numeric or boolean columns in ``feature_names``."""
        return cls.from_table(
            compute_scaling_stats(df, as_vector(feature_names), feature_names)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write names, means and scales as JSON."""
        files.write_json(spark, path, vars(self))

    def vector(self) -> Column:
        """Assemble the feature columns into a standardised vector."""
        return as_vector(standardize_exprs(self.names, self.means, self.scales))

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Standardise along the last axis."""
        return (values - self.means) / self.scales

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Convert standardised values back to their original units."""
        return values * self.scales + self.means
