"""Schemas for all inputs and incrementally updated tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()

MEMORY_COLUMNS = ("total_mb", "used_mb", "available_mb", "usage_percent")
SERVED_FEATURES = (
    "session_duration_seconds",
    "event_count",
    "avg_used_mb",
    "max_usage_percent",
)

_MEMORY_FIELDS = dict.fromkeys(MEMORY_COLUMNS, _DOUBLE)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BROWSER_HISTORY = _struct(
    event_id=_LONG,
    device_id=_LONG,
    event_time=_TIME,
    url=_TEXT,
    title=_TEXT,
    domain=_TEXT,
    visit_count=_LONG,
    received_at=_TIME,
)
RAM_USAGE = _struct(
    sample_id=_LONG,
    device_id=_LONG,
    sample_time=_TIME,
    **_MEMORY_FIELDS,
    received_at=_TIME,
)
RAM_LOG = _struct(
    line_id=_LONG,
    device_id=_LONG,
    sample_time=_TEXT,
    **dict.fromkeys(MEMORY_COLUMNS, _TEXT),
)
SITE_LIST = _struct(domain=_TEXT, category=_TEXT)
HISTORY_VISITS = _struct(
    visit_id=_LONG, device_id=_LONG, url_id=_LONG, visit_time=_LONG, synced_at=_TIME
)
HISTORY_URLS = _struct(
    url_id=_LONG, url=_TEXT, title=_TEXT, visit_count=_LONG, synced_at=_TIME
)
HISTORY_UPLOADS = _struct(
    upload_id=_LONG, device_id=_LONG, uploaded_at=_TIME, content=BinaryType()
)
FORECAST_LOG = _struct(
    forecast_id=_LONG,
    device_id=_LONG,
    issued_at=_TIME,
    model_version=_TEXT,
    predicted_category=_TEXT,
    category_confidence=_DOUBLE,
    predicted=_struct(**dict.fromkeys(SERVED_FEATURES, _DOUBLE)),
)
FORECAST_REQUESTS = _struct(
    request_id=_LONG, requested_at=_TIME, categories=ArrayType(_TEXT)
)
SEGMENT_MODEL = _struct(
    segment_id=_LONG,
    feature=_TEXT,
    feature_mean=_DOUBLE,
    feature_scale=_DOUBLE,
    centroid=_DOUBLE,
)

COLLECTED_HISTORY = _struct(
    visit_id=_LONG,
    device_id=_LONG,
    event_time=_TIME,
    url=_TEXT,
    title=_TEXT,
    domain=_TEXT,
    visit_count=_LONG,
)
VISITS_BY_URL = _struct(url_id=_LONG, visit_id=_LONG)
SESSION_COUNTS = _struct(device_id=_LONG, session_count=_LONG)
READINGS = _struct(line_id=_LONG, device_id=_LONG, sample_time=_TIME, **_MEMORY_FIELDS)
QUARANTINE = _struct(
    **dict.fromkeys(RAM_LOG.names, _TEXT),
    malformed_line=_TEXT,
    has_valid_time=BooleanType(),
    has_valid_numbers=BooleanType(),
)
EVENTS = _struct(
    event_id=_LONG, device_id=_LONG, event_time=_TIME, domain=_TEXT, visit_count=_LONG
)
SAMPLES = _struct(sample_id=_LONG, device_id=_LONG, sample_time=_TIME, **_MEMORY_FIELDS)
MATCHES = _struct(
    event_id=_LONG, device_id=_LONG, event_time=_TIME, sample_id=_LONG, **_MEMORY_FIELDS
)
CATEGORIZED_EVENTS = _struct(
    event_id=_LONG, device_id=_LONG, domain=_TEXT, category=_TEXT
)
CATEGORY_CHANGES = _struct(
    change=_TEXT,
    event_id=_LONG,
    device_id=_LONG,
    domain=_TEXT,
    old_category=_TEXT,
    new_category=_TEXT,
)
DOMAIN_SPANS = _struct(
    device_id=_LONG, domain=_TEXT, span_start=_TIME, span_end=_TIME, event_count=_LONG
)
LIVE_SESSIONS = _struct(
    device_id=_LONG,
    session_start=_TIME,
    session_end=_TIME,
    event_count=_LONG,
    unique_domains=_LONG,
    dominant_category=_TEXT,
)
CATEGORY_ACTIVITY = _struct(window_start=_TIME, category=_TEXT, event_count=_LONG)
MEMORY_WINDOWS = _struct(
    device_id=_LONG,
    window_start=_TIME,
    sample_count=_LONG,
    heavy_samples=_LONG,
    max_usage_percent=_DOUBLE,
    avg_used_mb=_DOUBLE,
)
SERVED_FORECASTS = _struct(
    forecast_id=_LONG, device_id=_LONG, predicted_category=_TEXT, issued_at=_TIME
)
RECOMMENDATIONS = _struct(
    forecast_id=_LONG,
    device_id=_LONG,
    predicted_category=_TEXT,
    recommendation_rank=IntegerType(),
    recommended_category=_TEXT,
    score=_DOUBLE,
    reason=_TEXT,
)
SESSION_FEATURES = _struct(
    device_id=_LONG,
    session_id=_LONG,
    session_start=_TIME,
    session_end=_TIME,
    hour=_LONG,
    day_of_week_num=_LONG,
    is_weekend=BooleanType(),
    time_of_day=_TEXT,
    session_hour_span=_DOUBLE,
    crosses_midnight=BooleanType(),
    session_duration_seconds=_LONG,
    event_count=_LONG,
    unique_domains=_LONG,
    unique_categories=_LONG,
    dominant_category=_TEXT,
    total_visit_count=_LONG,
    min_used_mb=_DOUBLE,
    avg_used_mb=_DOUBLE,
    max_used_mb=_DOUBLE,
    avg_available_mb=_DOUBLE,
    avg_usage_percent=_DOUBLE,
    max_usage_percent=_DOUBLE,
    repeat_visit_ratio=_DOUBLE,
    max_domain_repeats=_LONG,
    top_domain_share=_DOUBLE,
    top_category_share=_DOUBLE,
    events_per_minute=_DOUBLE,
    avg_gap_seconds=_DOUBLE,
    median_gap_seconds=_DOUBLE,
    max_gap_seconds=_DOUBLE,
    category_entropy=_DOUBLE,
    domain_entropy=_DOUBLE,
    domain_diversity_index=_DOUBLE,
    category_switch_count=_LONG,
)
