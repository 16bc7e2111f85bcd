"""Data quality checks on the feature table before model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, expr

from tabtrail.errors import DataValidationError
from tabtrail.functions.vectors import is_finite
from tabtrail.operators.features import NUMERIC_FEATURES, filter_complete_sessions
from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.plans.lake import INCOMPLETE_SESSIONS, Lake


def quarantine_incomplete_sessions(
    lake: Lake,
    features: DataFrame,
    strict: bool = False,
    needed: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Return stored sessions with all ``needed`` features and quarantine the rest with their invalid column names.

    Null and non-finite values are invalid. In ``strict`` mode, any such value raises an error naming those columns.
    """
    complete_sessions = filter_complete_sessions(features, needed)
    null_checks_sql = ", ".join(
        f"if({is_finite(name)}, NULL, '{name}')" for name in needed
    )
    observation = Observation()
    flagged = features.selectExpr(
        *SESSION_KEY, f"concat_ws(', ', {null_checks_sql}) AS null_columns"
    ).observe(
        observation,
        count("*").alias("sessions"),
        expr("count_if(null_columns <> '') AS incomplete"),
        collect_set("null_columns").alias("patterns"),
    )
    lake.write(INCOMPLETE_SESSIONS, flagged.filter("null_columns <> ''"))
    session_count, incomplete_count, patterns = (
        observation.get[name] for name in ("sessions", "incomplete", "patterns")
    )
    null_columns = [
        name
        for name in needed
        if any(name in pattern.split(", ") for pattern in patterns)
    ]
    if not session_count:
        raise DataValidationError("the feature table is empty")
    if incomplete_count == session_count or (strict and incomplete_count):
        raise DataValidationError(
            f"{incomplete_count} of {session_count} sessions lack values in {', '.join(null_columns)}"
        )
    lake.record(
        "screening",
        {"strict": strict},
        sessions=session_count,
        incomplete=incomplete_count,
        null_columns=null_columns,
    )
    return complete_sessions
