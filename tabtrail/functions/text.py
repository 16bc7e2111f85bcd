"""Trimming and strict parsing of log text. Unparseable values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nanvl,
    nullif,
    overlay,
    regexp_like,
    regexp_replace,
    replace,
    substring,
    when,
)

# Spark's trim removes only the plain space; this also covers tabs, line breaks and non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d/\d\d/(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMESTAMP_PATTERN = (
    rf"\A(?:{_DATE_PATTERN})[ T]{_TIME_PATTERN}(?:Z|[+-]\d\d:[0-5]\d)?\z"
)
_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return regexp_like(text, lit(rf"\A{WHITE_SPACE}*\z"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent.

    A plain cast would also accept ``NaN``, ``inf``, hexadecimals and suffixes such as ``12d``.
    """
    number = when(
        regexp_like(text, lit(_NUMBER_PATTERN)), btrim(text, lit(_ASCII_WHITE_SPACE))
    ).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return nanvl(number % math.inf, lit(None))


def parse_instant(text: Column | str) -> Column:
    """Parse a timestamp: a date (``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``MM/dd/yyyy``), a space or ``T``, and ``HH:mm:ss``.

    Accepts up to six fractional digits, and ``Z`` or an offset of at most 18 hours, such as ``+05:30``.
    The time zone defaults to UTC.
    """
    trimmed = btrim(text, lit(_ASCII_WHITE_SPACE))
    year_first = concat(
        substring(trimmed, 7, 4), lit("/"), overlay(trimmed, lit(""), 6, 5)
    )
    iso = replace(
        when(substring(trimmed, 3, 1) == "/", year_first).otherwise(trimmed),
        lit("/"),
        lit("-"),
    )
    has_zone = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    zone_if_valid = when(
        regexp_like(trimmed, lit(_TIMESTAMP_PATTERN)), when(has_zone, "").otherwise("Z")
    )
    return concat(iso, zone_if_valid).try_cast("timestamp")
