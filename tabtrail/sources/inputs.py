"""Readers for the tables in an input directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tabtrail.errors import DataValidationError
from tabtrail.sources import files, schemas
from tabtrail.sources.history import collect_history
from tabtrail.sources.memory_log import read_memory_log
from tabtrail.sources.tables import read_csv_as_strings, read_table


class Inputs:
    """Input tables, each loaded with its declared schema on first access.

    A table is a file or directory named ``NAME.parquet``. The site list and the memory log may be ``NAME.csv`` instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Resolve a table's path. Raise if it exists as both CSV and Parquet, since choosing either would drop data."""
        csv_path, parquet_path = (
            f"{self._folder}/{name}.{extension}" for extension in ("csv", "parquet")
        )
        if name not in ("domain_category_map", "ram_log") or not files.exists(
            self.spark, csv_path
        ):
            return parquet_path
        if files.exists(self.spark, parquet_path):
            raise DataValidationError(
                f"{self._folder} holds {name} both as CSV and as Parquet"
            )
        return csv_path

    @cached_property
    def history(self) -> DataFrame:
        """One row per page view received."""
        return read_table(
            self.spark, self.path("browser_history"), schemas.BROWSER_HISTORY
        )

    @cached_property
    def samples(self) -> DataFrame:
        """One row per memory sample received."""
        return read_table(self.spark, self.path("ram_usage"), schemas.RAM_USAGE)

    @cached_property
    def visits(self) -> DataFrame:
        """The ``visits`` rows exported from browser databases."""
        return read_table(
            self.spark, self.path("history_visits"), schemas.HISTORY_VISITS
        )

    @cached_property
    def urls(self) -> DataFrame:
        """The ``urls`` rows exported from browser databases."""
        return read_table(self.spark, self.path("history_urls"), schemas.HISTORY_URLS)

    @cached_property
    def exported_history(self) -> DataFrame:
        """The ``visits`` and ``urls`` exports, deduplicated and joined to one row per visit."""
        return collect_history(self.visits, self.urls)

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded browser database files, one per row."""
        return read_table(
            self.spark, self.path("history_uploads"), schemas.HISTORY_UPLOADS
        )

    @cached_property
    def forecast_log(self) -> DataFrame:
        """Previously served forecasts."""
        return read_table(self.spark, self.path("forecast_log"), schemas.FORECAST_LOG)

    @cached_property
    def forecast_requests(self) -> DataFrame:
        """What-if forecast requests from the dashboard."""
        return read_table(
            self.spark, self.path("forecast_requests"), schemas.FORECAST_REQUESTS
        )

    @cached_property
    def segment_model(self) -> DataFrame:
        """A saved segmentation model."""
        return read_table(self.spark, self.path("segment_model"), schemas.SEGMENT_MODEL)

    @cached_property
    def site_list(self) -> DataFrame:
        """The raw domain-to-category mapping, before normalization."""
        path = self.path("domain_category_map")
        if path.endswith(".csv"):
            return read_csv_as_strings(
                self.spark, path, schemas.SITE_LIST.names, multiLine=True
            )
        return read_table(self.spark, path, schemas.SITE_LIST)

    def memory_log(self, multiline: bool = False) -> DataFrame:
        """Read the raw, unparsed memory log lines."""
        path = self.path("ram_log")
        if path.endswith(".csv"):
            return read_memory_log(self.spark, path, multiline)
        return read_table(self.spark, path, schemas.RAM_LOG)
