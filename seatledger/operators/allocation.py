"""Pro rata allocation of group-level amounts to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatledger.functions.amounts import total
from seatledger.operators.relational import aggregate, join_skewed


def with_weights(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    base_expr: str,
    *agg_exprs: str,
) -> DataFrame:
    """Join each row to its group and add a ``weight`` for allocating the group's amounts pro rata.

    The weight is the row's share of the group's sum of ``base_expr``, or an equal share if that sum is not
    positive, so each group's weights sum to 1. ``agg_exprs`` are additional aggregates over the group's rows.
    Rows without a group are dropped. The sums are aggregated and joined back, because a window would send
    all rows of a group through one task.
    """
    return with_weights_from_sums(
        df, with_group_sums(groups, df, keys, base_expr, *agg_exprs), keys, base_expr
    )


def with_group_sums(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    base_expr: str,
    *agg_exprs: str,
) -> DataFrame:
    """Add aggregates over each group's rows, dropping empty groups. This is the first step of ``with_weights``."""
    return groups.join(
        aggregate(
            df, keys, f"{total(base_expr)} AS _base", "count(*) AS _rows", *agg_exprs
        ),
        list(keys),
    )


def with_weights_from_sums(
    df: DataFrame, group_sums: DataFrame, keys: Sequence[str], base_expr: str
) -> DataFrame:
    """Compute weights from the output of ``with_group_sums``. ``df`` may have columns added since that step."""
    joined = join_skewed(df, group_sums, keys, "inner")
    return joined.selectExpr(
        "* EXCEPT (_base, _rows)",
        f"IF(_base > 0, ({base_expr}) / _base, 1 / _rows) AS weight",
    )
