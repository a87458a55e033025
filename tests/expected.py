"""Helpers for computing expected results from the reference SQL and comparing result tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

import duckdb
import pyarrow as pa

from seatledger.queries.statements import read_statements, build_standalone_sql
from seatledger.sources.landed import SCHEMAS

# A tie at the seventh decimal place can round either way in floating point, and sums accumulate a few such errors.
MONEY_TOLERANCE = 2.5e-6
RELATIVE_TOLERANCE = 1e-9


def run_reference_sql(
    name: str,
    data_dir: str,
    filters: Mapping[str, str] | None = None,
    more: Mapping[str, str] | None = None,
) -> pa.Table:
    """Run a statement in DuckDB. ``filters`` maps landed tables to row predicates; ``more`` adds statements."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            condition = (filters or {}).get(table, "true")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet' WHERE {condition}"
            )
        return connection.sql(
            build_standalone_sql(name, {**read_statements(), **(more or {})})
        ).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]
    row_pairs = zip(
        _sort_rows(actual, float_mask), _sort_rows(expected, float_mask), strict=True
    )
    for actual_row, expected_row in row_pairs:
        mismatched_columns = [
            name
            for name, *values in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*values)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  got      {actual_row}\n  expected {expected_row}"


def _sort_rows(table: pa.Table, float_mask: list[bool]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            (value is None, value or 0)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=sort_key)


def _normalize_value(value):
    return value.isoformat() if isinstance(value, datetime) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=MONEY_TOLERANCE
        )
    return actual == expected
