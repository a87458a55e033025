"""Aggregation, join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.functions.sql import literal


def aggregate(rows: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates. Returns exactly one row if ``group_by`` is empty."""
    return rows.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup to rows whose join key may be heavily skewed or often null.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle,
    which is not the case for a lookup just grouped by the join key. Joining on a computed copy of its key
    forces that shuffle. A lookup that turns out to be small is broadcast instead, at no extra cost.
    """
    keys = [on] if isinstance(on, str) else list(on)
    columns = [
        f"least({name}, {name}) AS {name}" if name in keys else name
        for name in lookup.columns
    ]
    return rows.join(lookup.selectExpr(*columns), keys, how)


def join_lookups_where(
    rows: DataFrame, condition: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join each lookup on its key to the rows that satisfy ``condition``; other rows bypass every shuffle.

    The condition must never be null. ``rows`` is read twice, so it should be materialized or come from a shuffle.
    """
    joined = reduce(
        lambda acc, key: join_skewed(acc, lookups[key], key),
        lookups,
        rows.where(condition),
    )
    return union_by_name(joined, rows.where(f"NOT ({condition})"))


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_col: str, filter_words: int = 1 << 21
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Each key in ``keys_df`` sets four bits in one 64-bit word of a Bloom filter. The filter has at most
    ``filter_words`` rows regardless of the number of keys, so it can always be broadcast; more keys only raise
    the false positive rate.
    """
    word_index = f"pmod(xxhash64({key_col}), {filter_words}) AS _filter_word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key_col}), {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = aggregate(
        keys_df, [word_index], f"bit_or({bitmask}) AS _filter_bits"
    ).hint("broadcast")
    joined = rows.selectExpr("*", word_index).join(bloom_filter, "_filter_word")
    return joined.where(f"({bitmask}) & ~_filter_bits = 0").select(*rows.columns)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named tables, adding the source table's name as the first column."""
    return union_by_name(
        *(
            rows.selectExpr(f"{literal(name)} AS {label_col}", "*")
            for name, rows in tables.items()
        )
    )


def merge_metrics_by_key(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Merge metric tables that each have one row per key. Missing metrics default to 0, and key matching is null-safe."""
    combined = union_by_name(*tables)
    metric_cols = (name for name in combined.columns if name not in keys)
    return aggregate(
        combined, keys, *(f"coalesce(max({name}), 0) AS {name}" for name in metric_cols)
    )


def pick(rows: DataFrame, columns: str) -> DataFrame:
    """Select the columns named in a whitespace-separated string."""
    return rows.selectExpr(*columns.split())


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, embedded in the query plan so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
