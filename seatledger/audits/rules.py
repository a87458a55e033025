"""Generic data quality checks for any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.operators.relational import aggregate, join_skewed


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, treating nulls as equal."""
    return aggregate(rows, keys, "count(*) AS row_count").filter("row_count > 1")


def find_violations(
    rows: DataFrame, key_col: str, failure_conditions: Mapping[str, str]
) -> DataFrame:
    """Return a ``check_name`` and ``row_key`` for every failure condition that each row matches."""
    check_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in failure_conditions.items()
    )
    invalid_rows = rows.filter(
        " OR ".join(f"({condition})" for condition in failure_conditions.values())
    )
    return invalid_rows.selectExpr(
        f"explode(array_compact(array({check_exprs}))) AS check_name",
        f"{key_col} AS row_key",
    )


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent. Both tables must use the same key column name."""
    return join_skewed(
        child_df.filter(f"{foreign_key} IS NOT NULL"),
        parent_df.select(foreign_key),
        foreign_key,
        "left_anti",
    )


def check_pass_rates(
    rows: DataFrame,
    group_by: Sequence[str],
    pass_condition: str,
    percent: int = 98,
    min_rows: int = 0,
) -> DataFrame:
    """Check that each group's pass rate is at least ``percent``. Groups with fewer than ``min_rows`` rows always pass."""
    counts = aggregate(
        rows,
        group_by,
        "count(*) AS row_count",
        f"count_if({pass_condition}) AS good_count",
    )
    return counts.selectExpr(
        "*",
        f"row_count < {min_rows} OR good_count * 100 >= row_count * {percent} AS passed",
    )


def check_freshness(
    rows: DataFrame, time_col: str, cutoff: date | datetime
) -> DataFrame:
    """Return one row with the latest timestamp as ``newest_at``, flagged ``stale`` if it is null or before ``cutoff``."""
    latest = aggregate(rows, [], f"CAST(max({time_col}) AS TIMESTAMP) AS newest_at")
    return latest.selectExpr(
        "*", f"(newest_at >= {literal(cutoff)}) IS NOT TRUE AS stale"
    )


def check_metric(rows: DataFrame, metric_expr: str, pass_condition: str) -> DataFrame:
    """Return one row with the aggregate as ``metric_value`` and whether that column satisfies ``pass_condition``."""
    metric_df = aggregate(rows, [], f"CAST({metric_expr} AS DOUBLE) AS metric_value")
    return metric_df.selectExpr("*", f"{pass_condition} AS passed")


def failed(results: DataFrame) -> DataFrame:
    return results.filter("NOT passed")
