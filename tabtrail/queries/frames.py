"""Derived DataFrames used as query inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tabtrail.models.examples import SequenceDataset
from tabtrail.models.scaling import Scaler
from tabtrail.models.segments import SegmentModel
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.features import (
    SEGMENT_FEATURES,
    filter_complete_sessions,
    events_from_feeds,
    session_features,
)
from tabtrail.operators.nearest import align_nearest
from tabtrail.operators.outcomes import join_forecast_outcomes, get_served_forecasts
from tabtrail.operators.recommend import build_category_catalog, recommend
from tabtrail.operators.sequences import behavior_sequences
from tabtrail.operators.sessions import (
    get_dominant_categories,
    compute_session_bounds,
    sessionize,
)
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.scratch import materialize
from tabtrail.sources.site_list import site_lookup


class QueryContext(Inputs):
    """A query's input tables and derived datasets, built lazily with the default settings."""

    @cached_property
    def categorizer(self) -> Categorizer:
        """Categorizer built from the cleaned site list."""
        return Categorizer(site_lookup(self.site_list))

    @cached_property
    def aligned(self) -> DataFrame:
        """Page views with their nearest memory sample."""
        return align_nearest(self.history, self.samples)

    @cached_property
    def categorized(self) -> DataFrame:
        """Page views with their category."""
        return self.categorizer.categorize(self.history)

    @cached_property
    def sessionized(self) -> DataFrame:
        """Page views with their session and category."""
        return self.categorizer.categorize(sessionize(self.history))

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions with their start time, end time and event count."""
        return compute_session_bounds(self.history)

    @cached_property
    def categorized_sessions(self) -> DataFrame:
        """Sessions with their start time, end time and dominant category."""
        return get_dominant_categories(self.categorized)

    @cached_property
    def features(self) -> DataFrame:
        """Sessions with all their features."""
        return session_features(
            events_from_feeds(self.history, self.samples, self.categorizer)
        )

    @cached_property
    def stored_features(self) -> DataFrame:
        """Materialized session features, for queries that read them repeatedly."""
        return materialize(self.features)

    @cached_property
    def vectors(self) -> DataFrame:
        """Complete sessions with a standardized ``features`` vector."""
        sessions = filter_complete_sessions(self.stored_features)
        return sessions.withColumn(
            "features", Scaler.fit(sessions, SEGMENT_FEATURES).vector()
        )

    @cached_property
    def segmentation(self) -> SegmentModel:
        """The saved segment model."""
        return SegmentModel.from_table(self.segment_model, SEGMENT_FEATURES)

    @cached_property
    def segments(self) -> DataFrame:
        """Complete sessions with segments assigned by the saved model."""
        return self.segmentation.assign(filter_complete_sessions(self.features))

    @cached_property
    def labelled_vectors(self) -> DataFrame:
        """Standardized session vectors with segments assigned by the saved model."""
        return self.segmentation.assign(self.vectors)

    @cached_property
    def sequences(self) -> DataFrame:
        """Materialized training sequences."""
        return materialize(behavior_sequences(self.stored_features))

    @cached_property
    def examples(self) -> SequenceDataset:
        """The validated and split sequence dataset with its fitted scaler."""
        return SequenceDataset.prepare(self.sequences)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Served forecasts joined to the next session."""
        return join_forecast_outcomes(self.forecast_log, self.categorized_sessions)

    @cached_property
    def catalog(self) -> DataFrame:
        """Catalog of each device's frequent session categories."""
        return build_category_catalog(self.categorized_sessions)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Ranked categories for the served forecasts."""
        return recommend(
            get_served_forecasts(self.forecast_log), self.catalog, "forecast_id"
        )
