"""Staging for organic search reports at four grains.

The provider omits rare queries from ``page_query``, so no grain is ever derived from another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import first_matching_label, coalesce_to_zero
from seatledger.functions.text import as_date
from seatledger.functions.urls import url_path
from seatledger.operators.ranking import first_per_key, prepend_hash_key

# Each report's dimension names, in the order they appear in `dimension_values`.
DIMENSION_SETS = {
    "totals": ("date",),
    "page": ("date", "page"),
    "device_country": ("date", "device", "country"),
    "page_query": ("date", "page", "query"),
}
GRAIN = (
    "property",
    "dimension_set",
    "report_date",
    "page",
    "search_query",
    "device",
    "country",
)
LATEST_FETCH_ORDER = (
    "fetched_at DESC, clicks DESC, impressions DESC, avg_position DESC, ctr DESC"
)


def parse_report_rows(search_rows: DataFrame) -> DataFrame:
    """Parse dimensions into columns, add a ``record_key``, fill null measures with 0 and drop malformed rows."""
    dimensions_expr = first_matching_label(
        {
            ",".join(dimensions): f"dimension_set = '{name}'"
            for name, dimensions in DIMENSION_SETS.items()
        }
    )

    def dimension_value_expr(dimension: str) -> str:
        return f"get(dimension_values, find_in_set('{dimension}', dimensions) - 1)"

    return (
        search_rows.selectExpr("*", f"{dimensions_expr} AS dimensions")
        .filter("size(dimension_values) = size(split(dimensions, ','))")
        # Nulls sort first. A lambda would disable codegen for this filter and force a copy of every row.
        .filter("get(sort_array(dimension_values), 0) IS NOT NULL")
        .selectExpr(
            "sha1(concat_ws('|', property, dimensions, dimension_values)) AS record_key",
            "property",
            "dimension_set",
            f"{as_date('get(dimension_values, 0)')} AS report_date",
            f"{dimension_value_expr('page')} AS page",
            f"{dimension_value_expr('query')} AS search_query",
            f"{dimension_value_expr('device')} AS device",
            f"{dimension_value_expr('country')} AS country",
            *coalesce_to_zero("clicks", "impressions", "ctr", "avg_position"),
            "fetched_at",
        )
        .filter("report_date IS NOT NULL")
    )


def newest_statements(search_rows: DataFrame) -> DataFrame:
    """Deduplicate report rows, keeping the latest fetch so that restated metrics are not double-counted."""
    return first_per_key(
        parse_report_rows(search_rows), prepend_hash_key(GRAIN), LATEST_FETCH_ORDER
    )


def search_facts(report_rows: DataFrame) -> DataFrame:
    """Select clicks, impressions and average position for each report row, and add the page path."""
    return report_rows.selectExpr(
        *GRAIN,
        f"{url_path('page')} AS page_path",
        "clicks",
        "impressions",
        "avg_position",
    )


def of_grain(facts: DataFrame, dimension_set: str) -> DataFrame:
    """Filter facts to one dimension set and drop the dimension columns it does not use."""
    columns_by_dimension = {
        "page": ["page", "page_path"],
        "query": ["search_query"],
        "device": ["device"],
        "country": ["country"],
    }
    unused_columns = (
        column
        for dimension, columns in columns_by_dimension.items()
        if dimension not in DIMENSION_SETS[dimension_set]
        for column in columns
    )
    return facts.filter(f"dimension_set = '{dimension_set}'").drop(*unused_columns)
