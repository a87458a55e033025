"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seatledger.files import StorageFolder

In = TypeVar("In")
Out = TypeVar("Out")

REQUIRED_SETTINGS = {
    # Timestamps are stored in UTC and converted to business dates explicitly.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A JSON field that does not match the schema becomes null without affecting the other fields.
    "spark.sql.json.enablePartialResults": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# For applications that run only this library's jobs. The jobs compile thousands of small plans, and artifact
# isolation would compile each plan twice: inside and outside the session's class loader.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings required for correct results and skew handling."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Cap partition discovery, which otherwise starts one task per directory of a date-partitioned table.
    listing_parallelism = spark.sparkContext.defaultParallelism
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_parallelism
    )
    # Spark regenerates the plan description after every AQE stage, even with the UI and event log disabled.
    if (
        spark.conf.get("spark.ui.enabled", "true")
        == spark.conf.get("spark.eventLog.enabled", "false")
        == "false"
    ):
        spark.conf.set("spark.sql.ui.explainMode", "simple")
    return spark


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder named by ``spark.checkpoint.dir``, where files outlive any executor."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="seatledger-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/seatledger-{sc.applicationId}/{label}-{uuid4().hex}"


def new_scoped_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path for intermediate tables, cleaned up by an enclosing ``releasing_scratch``."""
    path = new_scratch_path(spark, label)
    _scoped_scratch_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and return a DataFrame that reads them back.

    Besides truncating the lineage, Parquet enables column pruning and gives Spark accurate size statistics,
    which determine whether the table can be broadcast.
    """
    spark = rows.sparkSession
    path = new_scoped_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the directories materialized in this context on exit, invalidating DataFrames that read them."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            StorageFolder(spark, path).remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[In], Out], items: Iterable[In]
) -> list[Out]:
    """Run ``action`` on a few items, one thread each, so that independent Spark jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        # Each thread gets its own copy of the caller's job properties and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
