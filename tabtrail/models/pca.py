"""Single-pass principal component analysis (PCA) of feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from tabtrail.errors import ModelError
from tabtrail.functions.vectors import dot, element_exprs
from tabtrail.models.passes import Batch, MultiPassAggregator, Sums
from tabtrail.sources import files

_SIGN_TOLERANCE = 1e-9


def _second_moments(batch: Batch) -> Sums:
    vectors = batch["features"]
    return {
        "rows": np.int64(len(vectors)),
        "sum": vectors.sum(axis=0),
        "products": vectors.T @ vectors,
    }


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit loading vectors sorted by descending variance, their explained variance ratios, and the mean vector."""

    loadings: list[list[float]]
    variance_shares: list[float]
    mean: list[float]

    @classmethod
    def fit(cls, vectors: DataFrame) -> PrincipalComponents:
        """Compute all principal components of the materialised ``features`` column.

        For reproducibility, each component's sign is chosen so that its first largest-magnitude loading is positive.
        """
        sums = MultiPassAggregator(vectors.select("features")).total(_second_moments)
        if not sums:
            raise ModelError("there are no vectors to find principal components of")
        mean = sums["sum"] / sums["rows"]
        variances, components = np.linalg.eigh(
            sums["products"] / sums["rows"] - np.outer(mean, mean)
        )
        variances = variances[::-1].clip(min=0)
        components = components.T[::-1]
        magnitudes = np.abs(components)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _SIGN_TOLERANCE
        ).argmax(axis=1)
        components = (
            components
            * np.sign(components[np.arange(len(components)), max_indices])[:, None]
        )
        return cls(
            components.tolist(),
            (variances / (variances.sum() or 1.0)).tolist(),
            mean.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the loadings, explained variance ratios and mean as JSON."""
        files.write_json(spark, path, vars(self))

    def first(self, num_components: int) -> PrincipalComponents:
        """Return the top ``num_components`` components."""
        return PrincipalComponents(
            self.loadings[:num_components],
            self.variance_shares[:num_components],
            self.mean,
        )

    def keeping(self, variance_threshold: float) -> PrincipalComponents:
        """Return the fewest top components whose cumulative explained variance ratio exceeds ``variance_threshold``."""
        return self.first(
            int((np.cumsum(self.variance_shares) > variance_threshold).argmax()) + 1
        )

    def coordinates(self, vector_col: str = "features") -> Column:
        """Project the centred vector onto each component."""
        elements = element_exprs(vector_col, len(self.mean))
        return array(
            *(
                dot(elements, component) - float(np.dot(component, self.mean))
                for component in self.loadings
            )
        )
