"""Ridge regression forecaster for all next-session features, solved in closed form from one training pass."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabtrail.errors import require_setting
from tabtrail.models.examples import SequenceDataset
from tabtrail.models.passes import (
    Batch,
    MultiPassAggregator,
    Sums,
    matrix_to_list_array,
    to_numpy,
)
from tabtrail.models.scaling import Scaler
from tabtrail.sources import files


def _build_design_matrix(scaler: Scaler, windows: np.ndarray) -> np.ndarray:
    """Scale and flatten each window, then append a column of ones for the intercept."""
    return np.column_stack(
        [scaler.scale(windows).reshape(len(windows), -1), np.ones(len(windows))]
    )


@dataclass(frozen=True)
class RidgeForecaster:
    """A multi-output ridge regression model.

    ``weights`` has one row per flattened window element, a final intercept row, and one column per forecast feature.
    """

    scaler: Scaler
    weights: list[list[float]]

    @classmethod
    def fit(cls, dataset: SequenceDataset, penalty: float = 1.0) -> RidgeForecaster:
        """Minimise squared errors plus ``penalty`` times the squared weights. Intercepts are not regularised.

        All outputs share the normal equations, so one pass replaces a separate Spark ML fit per output.
        """
        require_setting(penalty > 0, "the ridge penalty must be positive")
        scaler = dataset.scaler

        def compute_normal_equations(batch: Batch) -> Sums:
            design_matrix = _build_design_matrix(scaler, batch["feature_vectors"])
            return {
                "gram": design_matrix.T @ design_matrix,
                "moment": design_matrix.T @ scaler.scale(batch["target_features"]),
            }

        sums = MultiPassAggregator(
            dataset.split("train").select("feature_vectors", "target_features")
        ).total(compute_normal_equations)
        penalty_matrix = np.diag([penalty] * (len(sums["gram"]) - 1) + [0.0])
        return cls(
            scaler,
            np.linalg.solve(sums["gram"] + penalty_matrix, sums["moment"]).tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RidgeForecaster:
        """Load a model written by ``save``."""
        model_data = files.read_json(spark, path)
        return cls(Scaler(**model_data["scaler"]), model_data["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights, scaling statistics and feature names as JSON."""
        files.write_json(spark, path, asdict(self))

    def predict(self, windows: DataFrame) -> DataFrame:
        """Replace ``feature_vectors`` with ``predicted_features``, in the original units."""
        scaler = self.scaler
        weights = np.array(self.weights)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                predictions = scaler.restore(
                    _build_design_matrix(scaler, to_numpy(batch["feature_vectors"]))
                    @ weights
                )
                yield batch.drop_columns("feature_vectors").append_column(
                    "predicted_features", matrix_to_list_array(predictions)
                )

        passthrough_ddl = windows.drop("feature_vectors").schema.toDDL()
        return windows.mapInArrow(
            predict_batches, f"{passthrough_ddl}, predicted_features array<double>"
        )
