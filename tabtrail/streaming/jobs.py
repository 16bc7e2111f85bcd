"""Start streaming jobs by name, using the paths in a run configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabtrail.config import RunConfig
from tabtrail.errors import SettingError
from tabtrail.operators.categories import Categorizer
from tabtrail.operators.recommend import build_category_catalog
from tabtrail.plans.lake import FEATURES, Lake
from tabtrail.sources import schemas
from tabtrail.sources.inputs import Inputs
from tabtrail.sources.scratch import materialize
from tabtrail.sources.site_list import site_lookup
from tabtrail.streaming import browsing, memory, recommendations
from tabtrail.streaming.runner import read_memory_log_stream, read_parquet_stream

JOBS = ("logs", "dedupe", "align", "sessions", "activity", "alerts", "recommendations")


def start_job(
    spark: SparkSession,
    config: RunConfig,
    job_name: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a job that streams new input files into the lake store of the same name.

    The streamed input tables must be directories.
    """
    inputs = Inputs(spark, config.input_dir)
    lake = Lake(spark, config.locations)
    settings = config.settings
    store = lake.store(job_name)

    def read_history() -> DataFrame:
        return read_parquet_stream(
            spark,
            inputs.path("browser_history"),
            schemas.BROWSER_HISTORY,
            files_per_batch,
        )

    def read_samples() -> DataFrame:
        return read_parquet_stream(
            spark, inputs.path("ram_usage"), schemas.RAM_USAGE, files_per_batch
        )

    def build_categorizer() -> Categorizer:
        return Categorizer(site_lookup(inputs.site_list))

    match job_name:
        case "logs":
            lines_df = read_memory_log_stream(
                spark, inputs.path("ram_log"), files_per_batch, settings.multiline_logs
            )
            return memory.ingest_logs(lines_df, store, interval)
        case "dedupe":
            return browsing.deduplicate_views(read_history(), store, interval)
        case "align":
            return memory.align_streams(
                read_history(),
                read_samples(),
                store,
                settings.tolerance_seconds,
                interval,
            )
        case "sessions":
            return browsing.track_sessions(
                read_history(),
                build_categorizer(),
                store,
                settings.inactivity_minutes,
                interval,
            )
        case "activity":
            return browsing.count_categories(
                read_history(), build_categorizer(), store, interval
            )
        case "alerts":
            return memory.alert_on_high_usage(read_samples(), store, interval=interval)
        case "recommendations":
            catalog_df = build_category_catalog(
                lake.read(FEATURES), settings.min_catalog_sessions
            )
            forecasts_df = read_parquet_stream(
                spark,
                inputs.path("forecast_log"),
                schemas.FORECAST_LOG,
                files_per_batch,
            )
            return recommendations.stream_recommendations(
                forecasts_df, materialize(catalog_df), store, settings.top_k, interval
            )
    raise SettingError(f"the streaming jobs are {', '.join(JOBS)}, not {job_name}")
