"""Helpers for starting checkpointed streaming queries and running batch logic on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatledger.run import Run
from seatledger.runtime import releasing_scratch
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.store import TableStore

# State grows with table size, so keep it on executor disks in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_stream(
    writer: DataStreamWriter, store: TableStore, name: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a query checkpointed in the store, applying ``STATE_STORE_CONFIG`` for any unset options.

    With ``every``, a trigger interval such as '1 minute', the query keeps running; otherwise it processes the
    available data and stops. Its state keeps the session's shuffle partition count from the first start.
    """
    for key, value in STATE_STORE_CONFIG.items():
        if store.spark.conf.get(key, None) is None:
            store.spark.conf.set(key, value)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", store.path(f"{name}_checkpoint")).start()


def for_each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` per micro-batch. An interrupted batch is replayed as is on restart."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with releasing_scratch(store.spark):
            process_batch(batch, batch_id)

    return start_stream(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_with_cleanup),
        store,
        name,
        every,
    )


def start_loader_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    loader: Callable[[Run, DataFrame], int | None],
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to a loader, such as ``spend_loader.load_spend``, as a separate logged run.

    Loaders are idempotent, so a failed batch stops the stream and is retried on restart. Pass ``full=True`` to
    loaders that use a watermark, because a stream may deliver late-arriving rows.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with Run(name, store, settings) as run:
            run.attempt(name, lambda: loader(run, batch))

    return for_each_batch(stream, store, name, process_batch, every)
