"""Helpers for rendering Python values as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: str | float | date) -> str:
    """Return a typed SQL literal. Strings are escaped, so settings and patterns can contain any character."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def is_in(expression: str, values: Iterable[str | float | date]) -> str:
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def between(expression: str, low: str | float | date, high: str | float | date) -> str:
    return f"({expression} BETWEEN {literal(low)} AND {literal(high)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def raises_error(expression: str) -> str:
    """Check whether an expression raises an error for a row. File and Python UDF errors still fail the job.

    Spark has no generic ``try``, but ``try_to_binary`` accepts any string and also catches errors in its argument.
    """
    return f"(try_to_binary(string(hash({expression})), 'utf-8') IS NULL)"


def coalesce_to_zero(*columns: str) -> list[str]:
    """Return select expressions that replace nulls with zero, e.g. after an outer join."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]
