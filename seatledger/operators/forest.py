"""Traversal of parent-child hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.operators.relational import join_skewed


def with_root_ancestor(
    edges: DataFrame, node_col: str, parent_col: str, max_depth: int
) -> DataFrame:
    """Follow each node's parent links until reaching an ancestor with no parent, for at most ``max_depth`` steps.

    Adds the ``ancestor`` reached and its ``depth``. For a cycle or a chain deeper than ``max_depth``, that ancestor
    is not a root and still appears as a node in ``edges``.
    """
    parent_lookup = edges.selectExpr(
        f"{node_col} AS ancestor", f"{parent_col} AS _next"
    )
    result = edges.selectExpr("*", f"{parent_col} AS ancestor", "1L AS depth")
    for _ in range(max_depth - 1):
        result = join_skewed(result, parent_lookup, "ancestor").selectExpr(
            *edges.columns,
            "coalesce(_next, ancestor) AS ancestor",
            "depth + IF(_next IS NULL, 0, 1) AS depth",
        )
    return result
