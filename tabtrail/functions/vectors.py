"""Arithmetic between ``array<double>`` columns and fitted constants.

Expressions are unrolled element by element because higher-order functions such as ``zip_with`` are
interpreted and would disable whole-stage code generation for the entire projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def as_vector(columns: Iterable[str]) -> Column:
    """Assemble numeric or boolean columns or SQL expressions into an array of doubles."""
    return expr(f"array({', '.join(f'double({column})' for column in columns)})")


def element_exprs(vector: str, size: int) -> list[str]:
    """Return a SQL expression for each element of an array column."""
    return [f"{vector}[{index}]" for index in range(size)]


def standardize_exprs(
    terms: Sequence[str], means: Iterable[float], scales: Iterable[float]
) -> list[str]:
    """Return the SQL expression ``(term - mean) / scale`` for each term."""
    return [
        f"(double({term}) - {_double_literal(mean)}) / {_double_literal(scale)}"
        for term, mean, scale in zip(terms, means, scales, strict=True)
    ]


def dot(terms: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the dot product of the terms and weights."""
    return expr(
        " + ".join(
            f"{term} * {_double_literal(weight)}"
            for term, weight in zip(terms, weights, strict=True)
        )
    )


def distance(terms: Sequence[str], point: Iterable[float]) -> Column:
    """Return the Euclidean distance between the terms and a fixed point."""
    squared_diffs = (
        f"pow({term} - {_double_literal(value)}, 2)"
        for term, value in zip(terms, point, strict=True)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def mean_vector(vector: str, size: int) -> Column:
    """Return an aggregate expression for the element-wise mean of an array column."""
    return as_vector(f"avg({element})" for element in element_exprs(vector, size))


def is_finite(term: str) -> str:
    """Return a SQL predicate that is true for finite numbers and false for null, NaN and infinite values."""
    return f"coalesce(abs(double({term})) < double('Infinity'), false)"
