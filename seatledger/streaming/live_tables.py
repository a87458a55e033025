"""Tables maintained by streaming queries. Results are independent of row order, batch boundaries and restarts.

Each table is a streaming aggregation without a watermark, so late data is never dropped, and each batch writes
only the rows for the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatledger.models import sessions
from seatledger.operators.relational import create_local_table
from seatledger.runtime import materialize, releasing_scratch
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.store import TableStore
from seatledger.staging import hits, shop
from seatledger.staging.payments import clean_objects, stage_transaction_fetches
from seatledger.streaming import corrections, rematching
from seatledger.streaming.batches import start_stream
from seatledger.streaming.buckets import STATE_BUCKETS
from seatledger.streaming.changes import ChangeTable
from seatledger.streaming.newest import get_latest_per_key

SHOP_RECORDS = "live_shop_records"
SESSIONS = "live_sessions"
REVISIONS = "transaction_revisions"
REMATCHES = "charge_rematches"
ORDER_TOTALS = "live_order_totals"

_TABLE_KEYS = {
    SHOP_RECORDS: shop.RECORD_KEYS,
    SESSIONS: ("session_key",),
    ORDER_TOTALS: ("order_key",),
}


def maintain_shop_records(
    shop_log: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each record from a streamed change log, ignoring stale and replayed versions."""
    records = get_latest_per_key(
        shop_log, shop.RECORD_KEYS, ("updated_at", "loaded_at")
    )
    return _get_change_table(store, SHOP_RECORDS).follow(records, every)


def read_shop_records(store: TableStore) -> DataFrame:
    return _get_change_table(store, SHOP_RECORDS).read()


def maintain_sessions(
    web_hits: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize streamed hits using the same aggregation as the batch pipeline."""
    return _get_change_table(store, SESSIONS).follow(
        sessions.sessionize(hits.flatten(web_hits, settings)), every
    )


def read_sessions(store: TableStore) -> DataFrame:
    return _get_change_table(store, SESSIONS).read()


def log_revisions(
    payment_objects: DataFrame,
    shop_orders: DataFrame,
    store: TableStore,
    every: str | None = None,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Append transaction changes from streamed payment objects to the store's revision log.

    PII is removed before anything is stored. Fetches are matched against a snapshot of the orders taken at query
    start; ``rematch_charges`` picks up later changes. The number of state ``buckets`` for this query and for
    ``maintain_order_totals`` is fixed at the first start; see ``fold_by_key``.
    """
    fetches = stage_transaction_fetches(clean_objects(payment_objects))
    revisions = corrections.compute_transaction_revisions(
        fetches, shop_orders, _get_or_init_bucket_count(store, buckets)
    )
    writer = revisions.writeStream.format("parquet")
    return start_stream(
        writer.option("path", store.path(REVISIONS)), store, REVISIONS, every
    )


def rematch_charges(shop_orders: DataFrame, store: TableStore) -> int:
    """Rematch logged charges against the current orders and return the number whose matched order changed.

    This fully scans the narrow revision log but writes only the changed charges, so ``maintain_order_totals``
    corrects only the affected orders. It is safe to call while both streams are running.
    """
    spark = store.spark
    rematch_dir = _ensure_rematch_dir(store)
    revisions = spark.read.schema(corrections.REVISIONS_SCHEMA).parquet(
        store.path(REVISIONS)
    )
    existing_rematches = spark.read.schema(rematching.REMATCHES_SCHEMA).parquet(
        rematch_dir
    )
    with releasing_scratch(spark):
        new_rematches = materialize(
            rematching.compute_next_rematches(
                revisions, existing_rematches, shop_orders
            ),
            "rematches",
        )
        if count := new_rematches.count():
            new_rematches.write.mode("append").parquet(rematch_dir)
    return count


def maintain_order_totals(
    store: TableStore, every: str | None = None, files_per_batch: int = 10_000
) -> StreamingQuery:
    """Update each order's fees, refunds and disputes from the revision log. Start ``log_revisions`` first."""
    reader = store.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    revisions = reader.schema(corrections.REVISIONS_SCHEMA).parquet(
        store.path(REVISIONS)
    )
    rematches = reader.schema(rematching.REMATCHES_SCHEMA).parquet(
        _ensure_rematch_dir(store)
    )
    totals = corrections.aggregate_order_totals(
        revisions, rematches, _get_or_init_bucket_count(store)
    )
    return _get_change_table(store, ORDER_TOTALS).follow(totals, every)


def read_order_totals(store: TableStore) -> DataFrame:
    return _get_change_table(store, ORDER_TOTALS).read().filter("transactions > 0")


def _get_or_init_bucket_count(
    store: TableStore, initial_count: int = STATE_BUCKETS
) -> int:
    """Return the bucket count persisted at the first start; any other count would hash keys to the wrong state."""
    count_path = store.qualified(f"{REVISIONS}_checkpoint/buckets")
    if not store.folder.exists(count_path):
        store.folder.create_text(count_path, str(initial_count))
    return int(store.folder.read_text(count_path))


def _ensure_rematch_dir(store: TableStore) -> str:
    """Return the rematch directory, creating it if needed because a streaming source path must exist."""
    create_local_table(store.spark, [], rematching.REMATCHES_SCHEMA).write.mode(
        "ignore"
    ).parquet(store.path(REMATCHES))
    return store.path(REMATCHES)


def _get_change_table(store: TableStore, name: str) -> ChangeTable:
    return ChangeTable(store, name, _TABLE_KEYS[name])
