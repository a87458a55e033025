"""Tests that incremental hourly runs match a full rebuild. Inserted and updated shop records are synthetic."""

from __future__ import annotations

import json
import shutil
from dataclasses import dataclass, replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from seatledger.plans import scheduled
from seatledger.plans.lineage import build_lineage
from seatledger.run import Run, RunFailed
from seatledger.runtime import run_concurrently
from seatledger.settings import DEFAULTS
from seatledger.sources.store import TableStore
from tests.expected import assert_same_rows, run_reference_sql
from tests.rows import record, make_shop_item, make_shop_order

LATEST = "2026-11-10T12:00"


@dataclass
class Shop:
    """A copy of the sample tables and of the store that a daily run built from them."""

    data_dir: str
    store: TableStore

    def find(self, query: str) -> list[dict]:
        rows = run_reference_sql(
            "sought", self.data_dir, more={"sought": query}
        ).to_pylist()
        assert rows, f"the sample has no case for: {query}"
        return rows

    def altered(self, entity: str, keys: str, **overrides) -> list[dict]:
        """Return updated versions of the records selected by the ``keys`` subquery."""
        current_rows = self.find(
            f"SELECT * FROM shop_objects WHERE entity = '{entity}' AND record_key IN ({keys})"
        )
        return [
            record(
                entity, row["record_key"], LATEST, **json.loads(row["j"]) | overrides
            )
            for row in current_rows
        ]

    def receive(self, changes: list[dict]) -> None:
        path = f"{self.data_dir}/shop_log.parquet"
        shop_log = pq.read_table(path)
        new_rows = [
            row | {"loaded_at": DEFAULTS.as_of + timedelta(hours=1)} for row in changes
        ]
        pq.write_table(
            pa.concat_tables(
                [shop_log, pa.Table.from_pylist(new_rows, shop_log.schema)]
            ),
            path,
        )

    def run_hourly(self, settings=DEFAULTS) -> dict[str, set[str]]:
        """Run the hourly job and return the partitions it wrote, keyed by table."""
        previous_folders = {
            name: set(self.store.current(name).folders)
            for name in scheduled.HOURLY_TABLES
        }
        with Run("hourly", self.store, settings) as run:
            scheduled.run_hourly(run, build_lineage(run.spark, self.data_dir, settings))
        new_folders = {
            name: set(self.store.current(name).folders) - folders
            for name, folders in previous_folders.items()
        }
        return {
            name: {folder.rpartition("=")[2] for folder in folders}
            for name, folders in new_folders.items()
            if folders
        }

    def assert_equals_a_whole_build(self) -> None:
        def assert_matches_reference(table_name: str) -> None:
            expected = run_reference_sql(table_name, self.data_dir)
            assert_same_rows(
                self.store.read(table_name)
                .selectExpr(*expected.column_names)
                .toArrow(),
                expected,
            )

        run_concurrently(
            self.store.spark, assert_matches_reference, scheduled.HOURLY_TABLES
        )


@pytest.fixture
def shop(spark, first_run, tiny_data, tmp_path) -> Shop:
    data_dir = shutil.copytree(
        tiny_data, tmp_path / "data", copy_function=shutil.copyfile
    )
    return Shop(
        str(data_dir),
        TableStore(
            spark, str(shutil.copytree(first_run.folder.root, tmp_path / "store"))
        ),
    )


def test_incremental_run_writes_only_affected_partitions_and_is_idempotent(shop):
    october_orders_sql = """SELECT order_key FROM unified_orders WHERE business_date BETWEEN '2026-10-02' AND '2026-10-30'
        AND order_type = 'ticket' ORDER BY 1 LIMIT 3"""
    changes = shop.altered(
        "orders", october_orders_sql, totalCents=123, discountCents=7
    )
    for i in range(10 - len(changes)):
        key = f"new {i}"
        created_at = f"2026-11-0{i + 1}T16:00:00Z"
        changes += [
            make_shop_order(key, 100, created_at),
            make_shop_item(key, key, 100, createdAt=created_at),
        ]
    shop.receive(changes)
    tables_changed_in_both_months = (
        "unified_orders",
        "order_item_economics",
        "ticket_bookings",
        "daily_kpis",
        "orders_reconciliation",
    )
    assert shop.run_hourly() == {
        **dict.fromkeys(tables_changed_in_both_months, {"20261001", "20261101"}),
        **dict.fromkeys(("unified_order_items", "customer_identity"), {"20261101"}),
    }
    assert shop.run_hourly() == {}
    shop.assert_equals_a_whole_build()


def test_changes_propagate_to_related_orders_via_charges_accounts_events_and_transfers(
    shop,
):
    [charged_order, *_] = shop.find(
        """SELECT order_key, checkout_session_key, o.customer_hash FROM payment_order_match JOIN stage_shop_orders o
        USING (order_key) WHERE match_method = 'checkout_session' AND o.customer_hash IS NOT NULL ORDER BY 1"""
    )
    [transfer_event] = shop.find(
        "SELECT max(event_key)[8:] AS post_id FROM ticket_bookings WHERE booking_kind = 'transfer_in'"
    )
    legacy_orders = shop.find(
        """SELECT order_key FROM customer_identity WHERE identity_source IN ('woo_surrogate', 'woo_propagated')
        UNION SELECT root_order_key FROM transfer_roots WHERE root_order_key IS NOT NULL"""
    )
    sold_items_clause = """FROM ticket_bookings JOIN unified_order_items i USING (order_item_key)
        WHERE i.era = 'current' AND net_seats > 0"""
    import_fields = {
        "source": "wordpressImport",
        "customerHash": charged_order["customer_hash"],
    }
    shop.receive(
        [
            make_shop_order(
                "usurper",
                900,
                checkoutSessionKey=charged_order["checkout_session_key"],
                updated=LATEST,
            ),
            *(
                make_shop_order(
                    str(n), 1, wordpressOrderId=row["order_key"][4:], **import_fields
                )
                for n, row in enumerate(legacy_orders)
            ),
            record(
                "events",
                "imported",
                wordpressSourceId=transfer_event["post_id"],
                eventDate="2026-01-01",
            ),
            *shop.altered(
                "events",
                f"SELECT min(i.event_key) {sold_items_clause}",
                eventDate="2026-06-20",
            ),
            *shop.altered(
                "venues", "SELECT venue_key FROM unified_events", metroKey="elsewhere"
            ),
            *shop.altered(
                "tickets",
                f"SELECT min(i.ticket_key) {sold_items_clause}",
                status="Cancelled",
                orderKey=None,
            ),
            *shop.altered(
                "order_items",
                f"SELECT max(order_item_key) {sold_items_clause}",
                orderKey="usurper",
            ),
            *shop.altered(
                "orders",
                f"SELECT max(i.order_key) {sold_items_clause}",
                status="Cancelled",
            ),
            *shop.altered(
                "refunds",
                "SELECT min(refund_key) FROM refund_facts",
                orderKey="usurper",
                completedAt=None,
            ),
            make_shop_order("undated", 300, None),
            make_shop_item("orphan", None, 100),
        ]
    )
    assert shop.run_hourly().keys() == set(scheduled.HOURLY_TABLES) - {
        "unified_instructors"
    }
    shop.assert_equals_a_whole_build()


def test_partially_committed_run_triggers_full_rebuild(shop, monkeypatch):
    original_commit = shop.store.commit

    def fail_on_bookings_commit(version, *args):
        if version.table == "ticket_bookings":
            raise OSError("stopped")
        original_commit(version, *args)

    shop.receive([make_shop_order("new", 100), make_shop_item("line", "new", 100)])
    previous_kpis_version = shop.store.current("daily_kpis")
    with monkeypatch.context() as patch, pytest.raises(
        RunFailed, match="ticket_bookings"
    ):
        patch.setattr(shop.store, "commit", fail_on_bookings_commit)
        shop.run_hourly()
    assert shop.store.current("daily_kpis") == previous_kpis_version
    assert shop.run_hourly().keys() == set(scheduled.HOURLY_TABLES)
    shop.assert_equals_a_whole_build()
