"""Rule-based advice, with a severity, for the user of a device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, when

from tabtrail.functions.urls import normalize_domain
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.operators.skew import join_lookup

HEAVY_RAM_PERCENT = 75
LATE_NIGHT_HOUR = 22
SOCIAL_CATEGORY = "Social Media"
FRAGMENTED_SWITCHES = 10
DOMINANT_SITE_PERCENT = 30


def _build_advice_card(
    advice: str, severity: str, evidence_col: str, condition: Column
) -> Column:
    card = expr(
        f"('{advice}' AS advice, '{severity}' AS severity, double({evidence_col}) AS evidence)"
    )
    return when(condition, card)


def advice_cards(
    features: DataFrame,
    heavy_ram_percent: float = HEAVY_RAM_PERCENT,
    min_switches: int = FRAGMENTED_SWITCHES,
) -> DataFrame:
    """Return one advice card per session and triggered rule, with the tested value as ``evidence``."""
    is_late_social = (col("hour") >= LATE_NIGHT_HOUR) & (
        col("dominant_category") == SOCIAL_CATEGORY
    )
    cards = array(
        _build_advice_card(
            "heavy_ram",
            "high",
            "max_usage_percent",
            col("max_usage_percent") > heavy_ram_percent,
        ),
        _build_advice_card("late_night_social", "medium", "hour", is_late_social),
        _build_advice_card(
            "task_fragmentation",
            "medium",
            "category_switch_count",
            col("category_switch_count") >= min_switches,
        ),
    )
    triggered_df = features.withColumn("card", explode(cards)).filter(
        "card IS NOT NULL"
    )
    return triggered_df.select(
        *SESSION_KEY, "card.advice", "card.severity", "session_start", "card.evidence"
    )


def dominant_sites(
    history: DataFrame, threshold_percent: float = DOMINANT_SITE_PERCENT
) -> DataFrame:
    """Return the normalised domains that account for more than ``threshold_percent`` of a device's page views."""
    site_counts = history.groupBy(
        "device_id", normalize_domain("domain").alias("domain")
    ).agg(count("*").alias("event_count"))
    device_totals = history.groupBy("device_id").agg(count("*").alias("total_events"))
    return (
        join_lookup(site_counts, device_totals, ["device_id"])
        .filter(
            col("domain").isNotNull()
            & (col("event_count") * 100 > col("total_events") * threshold_percent)
        )
        .selectExpr("*", "event_count / total_events AS share", "'low' AS severity")
    )
