"""Generate recommendations from forecasts and write them to the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabtrail.errors import DataValidationError
from tabtrail.operators.recommend import build_category_catalog, recommend
from tabtrail.operators.validation import require_columns
from tabtrail.plans.lake import RECOMMENDATIONS, ROWS_BY_FORECAST, Lake
from tabtrail.reports.forecasts import rows_by_forecast, score_by_rank, score_histogram
from tabtrail.sources.scratch import materialize


def recommendation_stage(
    lake: Lake,
    forecasts: DataFrame,
    sessions: DataFrame,
    forecast_id_col: str,
    top_k: int = 5,
    min_sessions: int = 3,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Write ranked categories for each forecast, and record the score distribution and skipped forecast count.

    Each device's category catalog is built from ``dominant_category`` in ``sessions``. Forecasts are deduplicated,
    and skipped if they have no category or their device has no catalog entries. ``passthrough_cols`` are preserved.
    """
    columns = ["device_id", forecast_id_col, "predicted_category", *passthrough_cols]
    require_columns(forecasts, columns, "the forecasts")
    distinct_forecasts = forecasts.select(
        *(name for name in forecasts.columns if name in columns)
    ).distinct()
    forecast_count = distinct_forecasts.count()
    if not forecast_count:
        raise DataValidationError("there are no forecasts")
    catalog = materialize(build_category_catalog(sessions, min_sessions))
    if catalog.isEmpty():
        raise DataValidationError(
            f"no device has a category that dominates {min_sessions} of its sessions"
        )

    stored = lake.write(
        RECOMMENDATIONS, recommend(distinct_forecasts, catalog, forecast_id_col, top_k)
    )
    lake.write(ROWS_BY_FORECAST, rows_by_forecast(stored))
    rank_stats = sorted(score_by_rank(stored).collect())
    lake.record(
        "recommendations",
        {"top_k": top_k, "min_sessions": min_sessions},
        forecasts=forecast_count,
        skipped_forecasts=forecast_count
        - (rank_stats[0].recommendation_count if rank_stats else 0),
        mean_score_by_rank={
            row.recommendation_rank: row.mean_score for row in rank_stats
        },
        score_histogram=[
            row.asDict() for row in sorted(score_histogram(stored).collect())
        ],
    )
    return stored
