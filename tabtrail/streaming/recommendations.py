"""Streaming job that generates recommendations for served forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabtrail.operators.outcomes import get_served_forecasts
from tabtrail.operators.recommend import recommend
from tabtrail.sources import schemas
from tabtrail.sources.store import Batch, Store, Table
from tabtrail.streaming.runner import write_stream_to_store

PROCESSED_FORECASTS = Table(
    "answered_forecasts", schemas.SERVED_FORECASTS, time="issued_at"
)
RECOMMENDATIONS = Table("recommendations", schemas.RECOMMENDATIONS)


def stream_recommendations(
    forecasts_df: DataFrame,
    catalog_df: DataFrame,
    store: Store,
    top_k: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each forecast's ranked categories to ``RECOMMENDATIONS``, ignoring duplicate deliveries.

    ``catalog_df`` is read in every micro-batch, so pass a materialized DataFrame.
    """

    def append_recommendations(batch: Batch, batch_df: DataFrame) -> None:
        processed_df = batch.read(
            PROCESSED_FORECASTS, PROCESSED_FORECASTS.days_of(batch_df)
        )
        new_forecasts = batch.write(
            PROCESSED_FORECASTS,
            get_served_forecasts(batch_df, ["issued_at"]).join(
                processed_df, "forecast_id", "left_anti"
            ),
        )
        batch.write(
            RECOMMENDATIONS,
            recommend(new_forecasts.rows, catalog_df, "forecast_id", top_k),
        )

    return write_stream_to_store(
        forecasts_df.select(*PROCESSED_FORECASTS.schema.names),
        store,
        append_recommendations,
        interval,
    )
