"""Top-N selection and deduplication, globally or per key. ``order_by`` arguments are SQL ``ORDER BY`` lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``place``.

    Spark applies a small limit on ``row_number`` within each input partition before the shuffle, so even a
    heavily skewed key sends at most ``limit`` rows per partition to its task.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS place"
    )
    return ranked.filter(f"place <= {limit}").selectExpr(
        "CAST(place AS BIGINT) AS place", "* EXCEPT (place)"
    )


def top_n_rows(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based rank in ``place``. Spark plans a top-k rather than a full sort."""
    return top_n_per_key(df, [], order_by, limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order, such as a record's latest version in a change log."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def prepend_hash_key(keys: Sequence[str]) -> list[str]:
    """Prepend a hash to speed up sorting keys with a common prefix, such as URLs or prefixed ids.

    Grouping is unchanged. Spark sorts by the first eight bytes of the first key and fetches both rows on a tie.
    """
    return [f"xxhash64({', '.join(keys)})", *keys]


def build_crosswalk(df: DataFrame, foreign_id_col: str, target_col: str) -> DataFrame:
    """Map each non-null foreign id to its minimum target, so joining through the crosswalk never duplicates rows."""
    return aggregate(
        df.filter(f"{foreign_id_col} IS NOT NULL"),
        [foreign_id_col],
        f"min({target_col}) AS {target_col}",
    )


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key. Ties are broken by lowest value."""
    counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], "count(*) AS uses"
    )
    return first_per_key(counts, keys, f"uses DESC, {value_col}").drop("uses")
