"""Deduplicate a streamed change log to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate

# In a streaming query this is the micro-batch timestamp, which Spark checkpoints and reuses on replay.
_BATCH_TIMESTAMP_EXPR = "unix_micros(current_timestamp())"


def get_latest_per_key(
    stream: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Build an update-mode streaming aggregation that emits a key's row only when a newer version arrives.

    The state holds each key's latest row by ``version_columns`` and its batch timestamp. Ties keep the earlier
    batch's row, so stale and replayed rows emit nothing. If the clock moves backwards, a replayed row may be
    emitted again, but no change is lost. Nulls in a version column sort before all other values.
    """
    latest_expr = f"max_by(struct(row, batch), struct({', '.join(f'row.{name}' for name in version_columns)}, -batch)) AS newest"
    timestamped_rows = stream.selectExpr(
        "struct(*) AS row", f"{_BATCH_TIMESTAMP_EXPR} AS batch"
    )
    latest_rows = aggregate(
        timestamped_rows,
        [f"row.{name} AS key_{i}" for i, name in enumerate(key_columns)],
        latest_expr,
    )
    return latest_rows.filter(f"newest.batch = {_BATCH_TIMESTAMP_EXPR}").select(
        "newest.row.*"
    )
