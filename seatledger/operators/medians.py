"""Exact medians over trailing date windows, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate, union_by_name
from seatledger.operators.running import with_running_totals
from seatledger.runtime import materialize

_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS


def trailing_medians(
    values: DataFrame, queries: DataFrame, series_keys: Sequence[str], days: int
) -> DataFrame:
    """For each query, compute the count and exact median of its series' values dated 1 to ``days`` days earlier.

    ``values`` has the non-null ``series_keys``, ``day`` and ``value``; ``queries`` has ``series_keys`` and ``day``.
    Returns the series keys, ``day``, ``size`` and ``median`` for each distinct query with a non-empty window.

    Each series is ranked by value once. Radix selection then finds the rank of each window's median one
    hexadecimal digit at a time, using running counts per digit. The cost is O(n log n), and no task processes
    more than a few rows per calendar day, regardless of series size.
    """
    value_counts = aggregate(
        values.dropna(subset=["value"]),
        [*series_keys, "value", "day"],
        "count(*) AS copies",
    )
    ranked = materialize(
        with_running_totals(value_counts, series_keys, ["value", "day"], {"rank": "1"}),
        "ranked",
    )
    max_rank = ranked.selectExpr("coalesce(max(rank), 0)").first()[0]

    # Search for both the lower and the upper median, which are the same value when the count is odd.
    searches = queries.select(*series_keys, "day").distinct()
    searches = searches.selectExpr(
        "*",
        "explode(array(1, 2)) AS middle",
        "0L AS prefix",
        "0L AS passed",
        "0L AS size",
    )
    for shift in reversed(range(0, max(max_rank.bit_length(), 1), _DIGIT_BITS)):
        searches = _extend_rank_prefix(searches, ranked, series_keys, days, shift)

    middle_values = searches.join(
        ranked.selectExpr(*series_keys, "rank AS prefix", "value"),
        [*series_keys, "prefix"],
    )
    return aggregate(
        middle_values,
        [*series_keys, "day"],
        "max(size) AS size",
        "avg(value) AS median",
    )


def _extend_rank_prefix(
    searches: DataFrame,
    ranked: DataFrame,
    series_keys: Sequence[str],
    days: int,
    shift: int,
) -> DataFrame:
    """Extend each search's rank ``prefix`` by one digit; ``passed`` counts the window's values ranked below it."""
    window_events = ranked.selectExpr(
        *series_keys,
        f"shiftright(rank, {shift + _DIGIT_BITS}) AS prefix",
        f"shiftright(rank, {shift}) % {_RADIX} AS digit",
        f"stack(2, day + 1, copies, day + {days + 1}, -copies) AS (day, change)",
    )
    daily_deltas = aggregate(
        window_events,
        [*series_keys, "prefix", "day"],
        *(
            f"sum(IF(digit <= {digit}, change, 0)) AS up_to_{digit}"
            for digit in range(_RADIX)
        ),
    )
    window = f"OVER (PARTITION BY {', '.join(series_keys)}, prefix ORDER BY day)"
    running_counts = ", ".join(
        f"sum(up_to_{digit}) {window}" for digit in range(_RADIX)
    )
    return (
        union_by_name(searches, daily_deltas)
        .selectExpr(*searches.columns, f"array({running_counts}) AS up_to")
        .filter(f"middle IS NOT NULL AND up_to[{_RADIX - 1}] > 0")
        .selectExpr("* EXCEPT (size)", f"greatest(size, up_to[{_RADIX - 1}]) AS size")
        .selectExpr(
            "*",
            "array_size(filter(up_to, n -> passed + n < (size + middle) DIV 2)) AS digit",
        )
        .selectExpr(
            *series_keys,
            "day",
            "middle",
            f"prefix * {_RADIX} + digit AS prefix",
            "passed + coalesce(get(up_to, digit - 1), 0) AS passed",
            "size",
        )
    )
