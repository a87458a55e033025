"""Running totals that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from seatledger.operators.relational import aggregate, join_skewed
from seatledger.runtime import materialize

_SLICE_KEYS = ["_group", "_slice"]


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    slice_rows: int = 1 << 20,
) -> DataFrame:
    """Add running totals within each group, excluding the current row.

    ``sum_exprs`` maps each output column to the non-null expression to sum. ``order_cols`` must be unique
    within a group.

    A plain window would sort an entire group in one task. Instead, the table is range-partitioned and sorted,
    and large groups are split into slices. Totals are computed per slice, then offset by the totals of the
    preceding slices.
    """
    sort_cols = [*group_cols, *order_cols]
    numbered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = numbered.selectExpr("*", "monotonically_increasing_id() AS _row")
    # Range boundaries are sampled, so materialize to give both downstream branches the same row IDs.
    sliced = materialize(numbered, "ordered").selectExpr(
        "*",
        f"struct({', '.join(group_cols)}) AS _group",
        f"_row DIV {slice_rows} AS _slice",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = f"OVER (PARTITION BY _group, _slice ORDER BY _row {preceding_frame})"
    group_window = f"OVER (PARTITION BY _group ORDER BY _slice {preceding_frame})"

    local_totals = sliced.selectExpr(
        "*",
        *(
            f"sum({expr}) {slice_window} AS _own_{name}"
            for name, expr in sum_exprs.items()
        ),
    )
    slice_totals = aggregate(
        sliced,
        _SLICE_KEYS,
        *(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items()),
    )
    offsets = slice_totals.selectExpr(
        *_SLICE_KEYS,
        *(f"sum({name}) {group_window} AS _carried_{name}" for name in sum_exprs),
    )
    # Only a group that continues from the previous slice has an offset, leaving at most one row per slice.
    offsets = offsets.dropna(subset=[f"_carried_{name}" for name in sum_exprs])
    return local_totals.join(offsets, _SLICE_KEYS, "left").selectExpr(
        *df.columns,
        *(
            f"coalesce(_own_{name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sum_exprs
        ),
    )


def allocate_fifo(
    supply: DataFrame, demand: DataFrame, group_col: str, rows_per_block: int = 16
) -> DataFrame:
    """Allocate units from supply rows to demand rows in FIFO order within each group.

    Both inputs have the group column, a unique ``item``, a ``turn`` and a number of ``units``. Rows are ordered
    by turn, then item. Returns the group column, ``giver`` (the supply item), ``taker`` (the demand item) and
    the allocated ``units``.

    Running totals turn each side into consecutive intervals, and overlapping intervals are matched. The range
    join is binned into blocks of a few rows each to avoid a Cartesian product within a group.
    """
    combined = (
        supply.selectExpr(group_col, "true AS gives", "item", "turn", "units")
        .unionByName(
            demand.selectExpr(group_col, "false AS gives", "item", "turn", "units")
        )
        .filter("units > 0")
    )
    widths = aggregate(
        combined, [group_col], f"sum(units) DIV count(*) * {rows_per_block} AS width"
    )
    intervals = with_running_totals(
        join_skewed(combined, widths, group_col),
        [group_col, "gives"],
        ["turn", "item"],
        {"start": "units"},
    )
    blocks = intervals.selectExpr(
        "*",
        "explode(sequence(start DIV width, (start + units - 1) DIV width)) AS block",
    )

    def select_side(role: str, condition: str) -> DataFrame:
        return blocks.filter(condition).selectExpr(
            group_col,
            "block",
            "width",
            f"item AS {role}",
            f"start AS {role}_start",
            f"start + units AS {role}_end",
        )

    overlap_start = "greatest(giver_start, taker_start)"
    return (
        select_side("giver", "gives")
        .join(select_side("taker", "NOT gives"), [group_col, "block", "width"])
        .filter(f"{overlap_start} DIV width = block")
        .selectExpr(
            group_col,
            "giver",
            "taker",
            f"least(giver_end, taker_end) - {overlap_start} AS units",
        )
        .filter("units > 0")
    )
