"""Helpers for running Arrow code in Spark tasks, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seatledger.shipping import ship_library

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)


def repartition_by_range(
    df: DataFrame, sort_keys: Sequence[Column | str], min_partitions: int
) -> DataFrame:
    """Range-partition using the session's shuffle partition count, or ``min_partitions`` if that is larger."""
    use_default = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= min_partitions
    )
    return (
        df.repartitionByRange(*sort_keys)
        if use_default
        else df.repartitionByRange(min_partitions, *sort_keys)
    )


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``slice_bytes`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def wrap_rows(df: DataFrame, text_column: str) -> DataFrame:
    """Wrap each row in a ``row`` struct alongside its ``text`` to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), col(text_column).alias("text"))


def with_text_columns(
    df: DataFrame,
    text_column: str,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by calling ``compute`` on each slice of texts, without a shuffle.

    Null texts are passed as empty strings. Existing columns with the same names are replaced. Only the text column
    is sent to Python, so column pruning and predicate pushdown still apply to the other columns.
    """
    prepare_tasks(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_struct_array(texts: pa.Array) -> pa.Array:
        columns = compute(texts)
        arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def derive(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        derived = pa.concat_arrays(
            [
                compute_struct_array(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )
        pa.default_memory_pool().release_unused()
        return derived

    # The inline generator stops the optimizer from copying the UDF into downstream filters and evaluating it twice.
    return df.drop(*struct_type.names).select(
        "*", inline(array(derive(col(text_column).cast("string"))))
    )
