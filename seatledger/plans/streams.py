"""Streaming jobs. Each processes the incoming Parquet files of one landed table."""

from __future__ import annotations

from collections.abc import Iterator
from time import monotonic

from pyspark.sql.streaming import StreamingQuery

from seatledger.plans.lineage import derive_table
from seatledger.runtime import releasing_scratch
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.landed import stream_landed
from seatledger.sources.store import TableStore
from seatledger.streaming import live_tables

STREAMED_TABLES = ("shop_log", "web_hits", "payment_objects")


def follow(
    store: TableStore,
    data_dir: str,
    table: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    rematch_seconds: float = 900,
) -> None:
    """Stream ``<data_dir>/<table>.parquet``, which must be a directory, into its live table.

    ``every`` is the trigger interval. If set, run until a query fails; otherwise process the available data and return.
    Charges are matched against the latest shop orders at startup and then every ``rematch_seconds``.
    """
    queries = []
    try:
        for query in _start_streams_sequentially(
            store, data_dir, table, settings, every
        ):
            queries.append(query)
            if not every:
                query.awaitTermination()
        last_matched_at = monotonic()
        while not any(query.awaitTermination(timeout=1) for query in queries):
            if (
                table == "payment_objects"
                and monotonic() - last_matched_at >= rematch_seconds
            ):
                _rematch_charges(store, data_dir, settings)
                last_matched_at = monotonic()
    finally:
        for query in queries:
            query.stop()


def _start_streams_sequentially(
    store: TableStore, data_dir: str, table: str, settings: Settings, every: str | None
) -> Iterator[StreamingQuery]:
    stream_df = stream_landed(store.spark, f"{data_dir}/{table}.parquet", table)
    match table:
        case "shop_log":
            yield live_tables.maintain_shop_records(stream_df, store, every)
        case "web_hits":
            yield live_tables.maintain_sessions(stream_df, store, settings, every)
        case "payment_objects":
            yield live_tables.log_revisions(
                stream_df,
                derive_table(store.spark, data_dir, "shop_orders", settings),
                store,
                every,
            )
            _rematch_charges(store, data_dir, settings)
            yield live_tables.maintain_order_totals(store, every)
        case _:
            raise ValueError(f"only {', '.join(STREAMED_TABLES)} can be followed")


def _rematch_charges(store: TableStore, data_dir: str, settings: Settings) -> None:
    with releasing_scratch(store.spark):
        live_tables.rematch_charges(
            derive_table(store.spark, data_dir, "shop_orders", settings), store
        )
