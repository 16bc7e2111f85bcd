"""Normalize and deduplicate the manually maintained domain-to-category mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tabtrail.functions.text import null_if_empty, strip
from tabtrail.functions.urls import normalize_domain
from tabtrail.operators.validation import require_columns
from tabtrail.sources.schemas import SITE_LIST


def _entries(site_list: DataFrame) -> DataFrame:
    require_columns(site_list, SITE_LIST.names, "the site list")
    return site_list.select(
        normalize_domain("domain").alias("domain"),
        null_if_empty(strip("category")).alias("category"),
    ).dropna()


def site_lookup(site_list: DataFrame) -> DataFrame:
    """Build a lookup table with one category per normalized domain, excluding domains with conflicting categories."""
    return (
        _entries(site_list)
        .groupBy("domain")
        .agg(F.min("category").alias("category"), F.max("category").alias("other"))
        .filter("category = other")
        .drop("other")
    )


def repeated_domains(site_list: DataFrame) -> DataFrame:
    """Find duplicate domains after normalization; ``is_conflict`` flags those that ``site_lookup`` excludes."""
    return (
        _entries(site_list)
        .groupBy("domain")
        .agg(
            count("*").alias("row_count"),
            count_distinct("category").alias("category_count"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", expr("category_count > 1"))
    )
