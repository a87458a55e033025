"""Incrementally propagate shop changes to the affected rows and partitions of downstream tables.

All transformations reuse the model's own functions, applied only to the affected rows. There are four steps, and
each derives its affected rows from the diffs produced by the previous ones:

1. the changed order records;
2. the payments that reference a current or previous match key of those orders;
3. every affected order in full, along with all orders that share its transfer root;
4. the dates of those orders, payments and refunds, in the two marts.

If the catalog changed, it is rebuilt concurrently with the first two steps, which do not depend on it.

Large tables are only scanned and filtered by small key tables; they are never shuffled or re-parsed. Each
table's checks run on its rebuilt rows while its partitions are written as drafts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from seatledger.functions.sql import is_in
from seatledger.models import customers, orders, payments, transfers
from seatledger.models.economics import PURCHASE_ORDER_KEY
from seatledger.operators.relational import union_by_name
from seatledger.plans.periods import DatedTable, differences, net_changes
from seatledger.plans.publications import PublishSpec
from seatledger.plans.publishing import publish_tables, select_publish_specs
from seatledger.plans.warehouse import TableDefinition, TableDefinitions, table, view
from seatledger.run import Run
from seatledger.runtime import run_concurrently, materialize
from seatledger.sources.store import TableVersion
from seatledger.staging import archive, shop

# The date expression each table is partitioned by. ``shop_orders`` is stored only as an input to the others.
PARTITION_DATE_EXPRS = {
    "shop_orders": "created_at",
    "unified_venues": "NULL",
    "unified_instructors": "NULL",
    "unified_events": "event_date",
    "payment_order_match": "business_date",
    "unified_orders": "business_date",
    "unified_order_items": "created_at",
    "ticket_facts": "business_date",
    "refund_facts": "business_date",
    "seat_transfers": "transferred_at",
    "customer_identity": "placed_at",
    "order_item_economics": "purchase_date",
    "ticket_bookings": "purchase_date",
    "daily_kpis": "business_date",
    "orders_reconciliation": "business_date",
}
# The archive is immutable, so its staged tables are stored as is.
ARCHIVE_TABLES = ("archive_orders", "archive_lines", "transfer_roots")

_LEGACY_ORDER_KEY = archive.order_key("legacy_order_id")
_CATALOG_TABLES = ("unified_venues", "unified_instructors", "unified_events")
_ORDER_SCOPED_TABLES = (
    "unified_orders",
    "seat_transfers",
    "customer_identity",
    "order_item_economics",
    "ticket_bookings",
)
# Maps each child entity of an order to its target table (one row per record) and key column.
_ORDER_CHILD_TABLES = {
    "order_items": ("unified_order_items", "order_item_key"),
    "refunds": ("refund_facts", "refund_key"),
    "tickets": ("ticket_facts", "ticket_key"),
}

# Filters a stored table to the rows that the rebuilt rows replace.
Scope = Callable[[DataFrame], DataFrame]


def with_date_partitioning(
    run: Run, specs: Mapping[str, PublishSpec]
) -> dict[str, PublishSpec]:
    """Return the specs with the ``PARTITION_DATE_EXPRS`` tables written in full, partitioned for incremental updates."""

    def write(
        name: str, rows: DataFrame
    ) -> tuple[Callable[[], TableVersion], DataFrame]:
        version = _get_dated_table(run, name).draft(rows)
        return lambda: version, run.store.scan(version)

    return {
        name: (
            replace(spec, write=partial(write, name))
            if name in PARTITION_DATE_EXPRS
            else spec
        )
        for name, spec in specs.items()
    }


def apply_incremental_changes(
    run: Run, model: TableDefinitions, changed_records: DataFrame
) -> None:
    """Apply ``changed_records`` to the tables in ``PARTITION_DATE_EXPRS``.

    The tables must already reflect every other record in the shop's change log.
    """
    update = _IncrementalUpdate(run, model, changed_records)

    def publish_until_failure(
        steps: Sequence[Callable[[], tuple[TableDefinitions, dict[str, Scope]]]],
    ) -> set[str]:
        for step in steps:
            if failed := update.publish(*step()):
                return failed
        return set()

    parallel_branches = ([update.catalog], [update.records, update.payments])
    upstream_failures = set().union(
        *run_concurrently(run.spark, publish_until_failure, parallel_branches)
    )
    if failed := upstream_failures or publish_until_failure(
        [update.orders, update.days]
    ):
        for name in PARTITION_DATE_EXPRS.keys() - update.attempted:
            run.record(
                f"publish.{name}", "held_back", message=f"it comes after {min(failed)}"
            )


class _IncrementalUpdate:
    """The steps and shared state of one incremental update.

    Each step returns input overrides that replace the model's full tables, and the scope of each table it builds.
    """

    def __init__(self, run: Run, model: TableDefinitions, changed_records: DataFrame):
        self._run = run
        self._model = model
        self._changed = changed_records
        self._log = model["shop_log"].build()
        self._read = run.store.read
        self._before = {
            name: self._read(name) for name in ("unified_orders", "customer_identity")
        }
        self._changes: dict[str, DataFrame] = {}
        self._orders_in_play: DataFrame | None = None
        self.attempted: set[str] = set()

    def publish(
        self, inputs: TableDefinitions, scopes: Mapping[str, Scope]
    ) -> set[str]:
        """Rebuild, audit and patch the tables in ``scopes``, and return the names of those that failed."""

        def patch(
            name: str, key_cols: tuple[str, ...], rebuilt: DataFrame
        ) -> TableVersion:
            self._changes[name] = materialize(
                differences(scopes[name](self._read(name)), rebuilt), "differences"
            )
            return _get_dated_table(self._run, name).patched(
                self._changes[name], key_cols
            )

        def write(
            name: str, key_cols: tuple[str, ...], rows: DataFrame
        ) -> tuple[Callable[[], TableVersion], DataFrame]:
            rebuilt = materialize(rows, name)
            return partial(patch, name, key_cols, rebuilt), rebuilt

        self.attempted |= scopes.keys()
        specs = select_publish_specs(self._run.settings, scopes)
        patch_specs = {
            name: replace(spec, write=partial(write, name, spec.key))
            for name, spec in specs.items()
        }
        return set(
            publish_tables(self._run, self._model | inputs, patch_specs).failures
        )

    def catalog(self) -> tuple[TableDefinitions, dict[str, Scope]]:
        """Plan a full rebuild and diff of the catalog if it changed, since it is small relative to the orders."""
        if not self._changed.filter(is_in("entity", shop.DIMENSIONS)).isEmpty():
            return {}, dict.fromkeys(_CATALOG_TABLES, lambda df: df)
        self.attempted.update(_CATALOG_TABLES)
        for name in _CATALOG_TABLES:
            self._run.record(f"publish.{name}", "ok", 0, "unchanged")
        return {}, {}

    def records(self) -> tuple[TableDefinitions, dict[str, Scope]]:
        changed_keys = self._changed_keys("orders", "order_key")
        return {
            "shop_orders": _constant_definition(self._staged("orders", changed_keys))
        }, {"shop_orders": partial(_filter_by_keys, keys=changed_keys)}

    def payments(self) -> tuple[TableDefinitions, dict[str, Scope]]:
        """Plan a rematch of all transactions of each affected charge against every order that shares a match key."""
        all_transactions = self._read("payment_transactions")
        shop_orders = self._read("shop_orders")

        def find_matching_keys(
            rows: DataFrame, other_df: DataFrame, column: str
        ) -> DataFrame:
            return _materialize_distinct_keys(
                *(
                    _filter_by_keys(rows, other_df.select(key)).select(column)
                    for key in payments.MATCH_KEYS
                )
            )

        charge_ids = find_matching_keys(
            all_transactions, self._changes["shop_orders"], "charge_id"
        )
        transactions = materialize(
            _filter_by_keys(all_transactions, charge_ids), "transactions"
        )
        candidates = _filter_by_keys(
            shop_orders, find_matching_keys(shop_orders, transactions, "order_key")
        )
        inputs = {
            "payment_transactions": view(lambda: transactions),
            "shop_orders": _constant_definition(candidates),
        }
        return inputs, {
            "payment_order_match": partial(_filter_by_keys, keys=charge_ids)
        }

    def orders(self) -> tuple[TableDefinitions, dict[str, Scope]]:
        affected_keys = self._orders_in_play = self._with_families(
            self._touched_orders()
        )
        scopes = dict.fromkeys(
            _ORDER_SCOPED_TABLES, partial(_filter_by_keys, keys=affected_keys)
        )
        inputs = self._restricted(
            affected_keys, "shop_orders", "payment_order_match", *ARCHIVE_TABLES
        )

        def register_child_entity(entity: str, *extra_keys: DataFrame) -> DataFrame:
            name, key_col = _ORDER_CHILD_TABLES[entity]
            keys = _materialize_distinct_keys(
                self._changed_keys(entity, key_col),
                _filter_by_keys(self._read(name), affected_keys).select(key_col),
                *extra_keys,
            )
            records = materialize(self._staged(entity, keys), entity)
            scopes[name], inputs[f"shop_{entity}"] = partial(
                _filter_by_keys, keys=keys
            ), view(lambda: records)
            return records

        items, _ = run_concurrently(
            self._run.spark, register_child_entity, ("order_items", "refunds")
        )
        # A line's cancellation depends on the ticket it references, even if that ticket belongs to another order.
        tickets = register_child_entity("tickets", items.select("ticket_key"))
        ticket_orders = _filter_by_keys(
            self._read("shop_orders"), tickets.select("order_key")
        )
        inputs["ticket_facts"] = _constant_definition(
            orders.ticket_facts(tickets, ticket_orders, self._run.settings)
        )
        inputs["event_catalog"] = view(partial(self._read, "unified_events"))
        inputs["customer_identity"] = view(partial(self._identities, affected_keys))
        return inputs, scopes

    def days(self) -> tuple[TableDefinitions, dict[str, Scope]]:
        affected_days = self._touched_days()
        date_filter = _date_predicate("business_date", affected_days)
        daily_orders = materialize(
            self._read("unified_orders").filter(date_filter), "orders_of_days"
        )
        order_keys = daily_orders.select("order_key")
        payment_matches = self._read("payment_order_match")
        customer_keys = _materialize_distinct_keys(
            _filter_by_keys(self._read("customer_identity"), order_keys).select(
                "customer_hash"
            )
        )
        bookings = self._read("ticket_bookings").selectExpr(
            "*", f"{PURCHASE_ORDER_KEY} AS paid_by"
        )
        inputs = self._restricted(
            order_keys, "transfer_roots", "order_channels", "unified_order_items"
        ) | {
            "unified_orders": view(lambda: daily_orders),
            "paid_orders": view(lambda: daily_orders),
            "unified_events": view(partial(self._read, "unified_events")),
            "first_orders": _constant_definition(
                self._flagged_firsts(self._read, customer_keys, order_keys).filter(
                    date_filter
                )
            ),
            "bookings": _constant_definition(
                _filter_by_keys(bookings, order_keys.toDF("paid_by"))
            ),
            "session_channels": view(
                self._read("web_sessions").where,
                condition=_date_predicate("session_date", affected_days),
            ),
            "order_payment_totals": _constant_definition(
                payments.order_totals(_filter_by_keys(payment_matches, order_keys))
            ),
            "payment_order_match": _constant_definition(
                payment_matches.filter(date_filter)
            ),
            "refund_facts": _constant_definition(
                self._read("refund_facts").filter(date_filter)
            ),
        }
        return inputs, dict.fromkeys(
            ("daily_kpis", "orders_reconciliation"), lambda df: df.filter(date_filter)
        )

    def _touched_orders(self) -> DataFrame:
        """Return the keys of the affected orders.

        An order is affected if it is or was linked to a changed record, charge or event, or if its customer
        may have changed.
        """
        items = self._read("unified_order_items")
        ticket_keys = self._changed_keys("tickets", "ticket_key")
        affected_dfs = [
            self._changed_keys("orders", "order_key"),
            _filter_by_keys(items, ticket_keys),
        ]
        for entity in ("order_items", "refunds"):
            name, key_col = _ORDER_CHILD_TABLES[entity]
            changed_keys = self._changed_keys(entity, key_col)
            affected_dfs += [
                _filter_by_keys(self._read(name), changed_keys),
                self._staged(entity, changed_keys),
            ]
        if "unified_events" in self._changes:
            changed_events = net_changes(
                self._changes["unified_events"],
                ("event_key", "legacy_id", "event_date", "metro_key"),
            )
            legacy_event_ids = changed_events.selectExpr("legacy_id AS legacy_event_id")
            affected_dfs += [
                _filter_by_keys(items, changed_events.select("event_key")),
                _filter_by_keys(self._read("archive_lines"), legacy_event_ids),
            ]

        # An archive order's charge and imported copy identify its customer, and that of the account's other orders.
        imported_changes = self._changes["shop_orders"].filter(shop.IS_IMPORTED_ORDER)
        customer_changes = net_changes(
            imported_changes, (f"{_LEGACY_ORDER_KEY} AS order_key", "customer_hash")
        )
        identity_change_keys = _materialize_distinct_keys(
            customer_changes.select("order_key"),
            self._changes["payment_order_match"].select("order_key"),
        )
        return _materialize_distinct_keys(
            *(df.select("order_key") for df in affected_dfs),
            identity_change_keys,
            self._of_same_accounts(identity_change_keys),
        )

    def _with_families(self, keys: DataFrame) -> DataFrame:
        """Add each order's transfer root and all of that root's transfers, since seats and money move between them."""
        roots = self._read("transfer_roots")
        root_keys = _materialize_distinct_keys(
            keys.toDF("root_order_key"),
            _filter_by_keys(roots, keys).select("root_order_key"),
        )
        return _materialize_distinct_keys(
            root_keys.toDF("order_key"),
            _filter_by_keys(roots, root_keys).select("order_key"),
        )

    def _of_same_accounts(self, keys: DataFrame) -> DataFrame:
        archive_orders = self._read("archive_orders")
        return _filter_by_keys(
            archive_orders,
            _materialize_distinct_keys(
                _filter_by_keys(archive_orders, keys).select("account_id")
            ),
        ).select("order_key")

    def _identities(self, keys: DataFrame) -> DataFrame:
        """Resolve customer identity for the given orders, using all orders from the same accounts.

        ``keys`` must include every order related to them by a transfer.
        """
        related_keys = _materialize_distinct_keys(keys, self._of_same_accounts(keys))
        join_key_expr = (
            f"IF({shop.IS_IMPORTED_ORDER}, {_LEGACY_ORDER_KEY}, order_key) AS about"
        )
        shop_orders = _filter_by_keys(
            self._read("shop_orders").selectExpr("*", join_key_expr),
            related_keys.toDF("about"),
        )
        table_names = ("archive_orders", "payment_order_match", "transfer_roots")
        other_inputs = (
            _filter_by_keys(self._read(name), related_keys) for name in table_names
        )
        return _filter_by_keys(
            customers.resolve_identity(shop_orders, *other_inputs), keys
        )

    def _touched_days(self) -> list[int | None]:
        """Return the dates, as epoch days, of all changed rows and of orders whose first-order flag changed."""
        snapshot_readers = (self._before.__getitem__, self._read)
        affected_keys = self._orders_in_play
        order_dfs = [
            _filter_by_keys(read("unified_orders"), affected_keys)
            for read in snapshot_readers
        ]
        customer_keys = _materialize_distinct_keys(
            *(
                _filter_by_keys(read("customer_identity"), affected_keys).select(
                    "customer_hash"
                )
                for read in snapshot_readers
            )
        )
        flagged_dfs = run_concurrently(
            self._run.spark,
            lambda read: self._flagged_firsts(read, customer_keys),
            snapshot_readers,
        )
        first_order_dfs = (df.filter("is_first_order") for df in flagged_dfs)
        first_order_changes = differences(
            *(df.select("order_key", "business_date") for df in first_order_dfs)
        )
        affected_dfs = (
            *order_dfs,
            first_order_changes,
            self._changes["payment_order_match"],
            self._changes["refund_facts"],
        )
        days = union_by_name(
            *(df.selectExpr("unix_date(business_date) AS day") for df in affected_dfs)
        )
        return [day for (day,) in days.distinct().collect()]

    def _flagged_firsts(
        self,
        read: Callable[[str], DataFrame],
        customer_keys: DataFrame,
        *extra_keys: DataFrame,
    ) -> DataFrame:
        """Build ``first_orders`` for all orders of these customers, plus ``extra_keys`` orders that may have no customer."""
        order_keys = _materialize_distinct_keys(
            _filter_by_keys(read("customer_identity"), customer_keys).select(
                "order_key"
            ),
            *extra_keys,
        )
        unified_orders, identity = (
            _filter_by_keys(read(name), order_keys)
            for name in ("unified_orders", "customer_identity")
        )
        flagged = transfers.with_transfer_flag(
            unified_orders, _filter_by_keys(self._read("transfer_roots"), order_keys)
        )
        return customers.flag_first_orders(
            materialize(customers.with_customer(flagged, identity), "customer_orders")
        )

    def _restricted(self, keys: DataFrame, *table_names: str) -> TableDefinitions:
        return {
            name: _constant_definition(_filter_by_keys(self._read(name), keys))
            for name in table_names
        }

    def _changed_keys(self, entity: str, key_col: str) -> DataFrame:
        return self._changed.filter(f"entity = '{entity}'").selectExpr(
            f"record_key AS {key_col}"
        )

    def _staged(self, entity: str, keys: DataFrame) -> DataFrame:
        return shop.stage_entity(
            _filter_by_keys(self._log, keys.toDF("record_key")), entity
        )


def _get_dated_table(run: Run, name: str) -> DatedTable:
    return DatedTable(run.store, name, PARTITION_DATE_EXPRS[name], run.settings)


def _constant_definition(rows: DataFrame) -> TableDefinition:
    return table(lambda: rows)


def _materialize_distinct_keys(*key_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null values of single-column DataFrames.

    The result is materialized so that Spark can use its size to decide whether to broadcast it.
    """
    return materialize(union_by_name(*key_dfs).dropna().distinct(), "keys")


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, "left_semi").select(rows.columns)


def _date_predicate(column: str, epoch_days: list[int | None]) -> str:
    """Build a date predicate that allows partition and row-group pruning."""
    date_list = ", ".join(
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    )
    return f"{column} IN ({date_list or 'NULL'}) OR {column} IS NULL AND {None in epoch_days}"
