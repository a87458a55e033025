"""Split an ordered corpus into contiguous shards of nearly equal byte size to balance the load across readers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, octet_length
from pyspark.sql.types import StructType

from seatledger.llm.arrays import lengths_to_offsets
from seatledger.llm.tasks import repartition_by_range, prepare_tasks
from seatledger.operators.relational import aggregate, create_local_table
from seatledger.runtime import materialize

_ROWS_PER_RANGE = 1 << 18


def with_size(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus one for a separator) and ``text_crc32``. Null text is treated as empty."""
    text = coalesce(col(text_column), lit(""))
    return documents.withColumns(
        {"size": octet_length(text).cast("long") + 1, "text_crc32": crc32(text)}
    )


def assign_shards(
    df: DataFrame, shards: int, order_by: Sequence[str] = ("doc_id", "text_crc32")
) -> DataFrame:
    """Assign rows with a positive ``size`` a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Rows are range-partitioned and sorted. Per-partition prefix sums of ``size`` are combined with the partition
    totals to get global byte offsets. The bytes are split into equal ranges, and each row is assigned by its midpoint.
    A shard's size therefore differs from the mean by at most the size of the largest row, and one very long text can
    leave shards empty. All columns are shuffled, so drop the text first unless it will be written.

    Null keys sort first, ties are ordered by size, and duplicate rows each get a slot. Existing ``shard`` and
    ``slot`` columns are replaced. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    prepare_tasks(spark)
    sort_keys = [*order_by, "size"]
    partitioned = repartition_by_range(
        df.drop("shard", "slot"), sort_keys, df.count() // _ROWS_PER_RANGE
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).selectExpr(
        "struct(*) AS row", "size", "spark_partition_id() AS part"
    )
    schema = (
        StructType(list(ordered.schema))
        .add("local_bytes", "long")
        .add("local_rows", "long")
    )
    # Range boundaries are sampled, so materialize the sums to give all consumers the same partitioning.
    prefix_sums = materialize(
        ordered.mapInArrow(_with_partition_prefix_sums, schema), "sized"
    )

    totals = sorted(
        aggregate(
            prefix_sums, ["part"], "sum(size) AS bytes", "count(*) AS rows"
        ).collect()
    )
    byte_offsets, row_offsets = (
        lengths_to_offsets([total[name] for total in totals]).tolist()
        for name in ("bytes", "rows")
    )
    partition_offsets = zip((total.part for total in totals), byte_offsets, row_offsets)
    # Both broadcasts are bounded by configuration: one row per shuffle partition, and one per shard.
    with_offsets = prefix_sums.join(
        broadcast(
            create_local_table(
                spark, partition_offsets, "part int, bytes long, rows long"
            )
        ),
        "part",
    )
    doubled_midpoint = "CAST(2 * (bytes + local_bytes) + size AS DECIMAL(20))"
    sharded = with_offsets.selectExpr(
        "row",
        f"CAST({doubled_midpoint} * {shards} DIV {2 * max(byte_offsets[-1], 1)} AS INT) AS shard",
        "rows + local_rows AS place",
    )
    shard_starts = aggregate(sharded, ["shard"], "min(place) AS first_place")
    return sharded.join(broadcast(shard_starts), "shard").selectExpr(
        "row.*", "shard", "place - first_place AS slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to new ``shard=<n>`` Parquet partitions, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _with_partition_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each row's byte offset and row index within its partition."""
    byte_offset = row_offset = 0
    for batch in batches:
        sums = byte_offset + lengths_to_offsets(batch["size"].to_numpy())
        row_indices = row_offset + np.arange(len(batch))
        yield batch.append_column("local_bytes", pa.array(sums[:-1])).append_column(
            "local_rows", pa.array(row_indices)
        )
        byte_offset = sums[-1]
        row_offset = row_offset + len(batch)
