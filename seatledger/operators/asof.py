"""Forward as-of join: match each row to the next event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.operators.relational import join_skewed, union_by_name
from seatledger.operators.running import with_running_totals
from seatledger.runtime import materialize


def find_next_events(df: DataFrame, events: DataFrame) -> DataFrame:
    """Return each row's ``id`` with the id of its next event as ``next_id``, dropping unmatched rows.

    Both inputs have ``id``, ``key`` and ``at``. The next event is the earliest one with the same key strictly after
    the row, with ties broken by lowest id. Null keys and timestamps never match. The inputs are unioned into one
    timeline, the events are numbered, and each row is joined on the next event number. This avoids a range join,
    and the running count is computed in slices even for a heavily skewed key.
    """
    combined = union_by_name(
        events.selectExpr("*", "0 AS asks"), df.selectExpr("*", "1 AS asks")
    ).dropna(subset=["key", "at"])
    timeline = materialize(
        with_running_totals(
            combined, ["key"], ["at", "asks", "id"], {"number": "1 - asks"}
        ),
        "time_line",
    )
    numbered_events = timeline.filter("asks = 0").selectExpr(
        "key", "number", "id AS next_id"
    )
    return join_skewed(
        timeline.filter("asks = 1"), numbered_events, ["key", "number"], "inner"
    ).select("id", "next_id")
