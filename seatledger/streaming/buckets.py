"""Bucketed keyed state that updates many keys per Python call.

Spark builds several pandas objects for every group it passes to Python, which costs far more than updating a small
state. To amortize this, rows are grouped by a hash bucket of the key. Each bucket has one string column as input and
output, and a JSON state object with an entry per key. The trade-off is that a batch fully rewrites each changed bucket.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from seatledger.functions.sql import literal
from seatledger.shipping import ship_library

# Sized for up to about ten million keys, or several hundred per bucket.
STATE_BUCKETS = 1 << 14

# (key, current state or None, input rows) -> (new state, output rows)
StateUpdateFunc = Callable[[str, list | None, list[dict]], tuple[list, list[tuple]]]


def fold_by_key(
    stream: DataFrame,
    key: str,
    step: StateUpdateFunc,
    output_schema: str,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Update per-key state with ``step`` and return the rows it emits, parsed with ``output_schema``.

    Keys must be non-null strings, and rows and states must be JSON-serializable. A key's rows may be split across
    several calls, even within a batch. ``buckets`` must not change for the lifetime of a checkpoint.
    """
    ship_library(stream.sparkSession)
    serialized_input = stream.selectExpr(
        f"pmod(xxhash64({key}), {buckets}) AS bucket",
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS row",
    )
    update_bucket = partial(
        _update_bucket_state, key, step, StructType.fromDDL(output_schema).names
    )
    serialized_output = serialized_input.groupBy("bucket").applyInPandasWithState(
        update_bucket,
        "row string",
        "states string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return serialized_output.selectExpr(
        f"inline(array(from_json(row, {literal(output_schema)})))"
    )


def _update_bucket_state(
    key: str,
    step: StateUpdateFunc,
    columns: list[str],
    _: tuple[int],
    batches: Iterator[pd.DataFrame],
    bucket: GroupState,
) -> Iterator[pd.DataFrame]:
    states = json.loads(bucket.get[0]) if bucket.exists else {}
    changed = False
    for batch in batches:
        rows_by_key, output_rows = defaultdict(list), []
        for row in json.loads(f"[{','.join(batch['row'].tolist())}]"):
            rows_by_key[row.pop(key)].append(row)
        for key_value, rows in rows_by_key.items():
            old_state = states.get(key_value)
            states[key_value], results = step(key_value, old_state, rows)
            changed |= states[key_value] != old_state
            output_rows += (
                json.dumps(dict(zip(columns, result, strict=True)))
                for result in results
            )
        if output_rows:
            yield pd.DataFrame({"row": output_rows})
    if changed:
        bucket.update((json.dumps(states, separators=(",", ":")),))
