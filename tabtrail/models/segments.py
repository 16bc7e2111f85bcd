"""A persisted segmentation model that labels sessions without refitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, lit, struct

from tabtrail.errors import ModelError
from tabtrail.functions.vectors import distance, standardize_exprs
from tabtrail.models.scaling import Scaler
from tabtrail.operators.features import NUMERIC_FEATURES
from tabtrail.operators.validation import require_columns
from tabtrail.sources.schemas import SEGMENT_MODEL
from tabtrail.sources.tables import create_local_dataframe

# The model is inlined into the query plan, so its size is capped.
MAX_MODEL_ROWS = 10_000


class SegmentFeature(NamedTuple):
    """The scaling statistics and centroid coordinate, in scaled units, for one feature of one segment."""

    segment_id: int
    feature: str
    feature_mean: float
    feature_scale: float
    centroid: float


@dataclass(frozen=True)
class SegmentModel:
    """A nearest-centroid model with one term per segment and feature, ordered by segment."""

    terms: list[SegmentFeature]

    @classmethod
    def from_table(
        cls, model_df: DataFrame, feature_names: Sequence[str] = NUMERIC_FEATURES
    ) -> SegmentModel:
        """Load a model from a table, ignoring rows whose feature is not in ``feature_names``."""
        require_columns(model_df, SegmentFeature._fields, "the segment model")
        filtered_df = model_df.select(*SegmentFeature._fields).filter(
            col("feature").isin(*feature_names)
        )
        rows = filtered_df.limit(MAX_MODEL_ROWS + 1).collect()
        if not rows:
            raise ModelError("the segment model has no usable row")
        if len(rows) > MAX_MODEL_ROWS:
            raise ModelError(f"the segment model has more than {MAX_MODEL_ROWS} rows")
        return cls(sorted(SegmentFeature(*row) for row in rows))

    @classmethod
    def from_centres(
        cls, scaler: Scaler, centres: Mapping[int, Sequence[float]]
    ) -> SegmentModel:
        """Build a model from centres fitted on vectors standardised by ``scaler``."""
        return cls(
            [
                SegmentFeature(segment_id, name, mean, scale, float(centroid))
                for segment_id, centre in sorted(centres.items())
                for name, mean, scale, centroid in zip(
                    scaler.names, scaler.means, scaler.scales, centre, strict=True
                )
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that ``from_table`` can load."""
        return create_local_dataframe(spark, self.terms, SEGMENT_MODEL).coalesce(1)

    def assign(self, sessions: DataFrame) -> DataFrame:
        """Add the nearest ``segment_id`` and ``distance_to_centroid`` to complete sessions, breaking ties by lowest id."""
        require_columns(
            sessions,
            sorted({term.feature for term in self.terms}),
            "the session features",
        )
        segment_distances = [
            struct(
                _distance_to_centre(list(terms)).alias("distance"),
                lit(segment_id).cast("bigint").alias("segment_id"),
            )
            for segment_id, terms in groupby(
                self.terms, key=lambda term: term.segment_id
            )
        ]
        return sessions.withColumn(
            "_nearest", array_min(array(*segment_distances))
        ).selectExpr(
            *sessions.columns,
            "_nearest.segment_id",
            "_nearest.distance AS distance_to_centroid",
        )


def _distance_to_centre(terms: Sequence[SegmentFeature]) -> Column:
    _, feature_names, means, scales, centre = zip(*terms, strict=True)
    return distance(
        standardize_exprs(feature_names, means, [scale or 1.0 for scale in scales]),
        centre,
    )
