"""The daily and hourly jobs: load the sources into raw logs, then rebuild, audit and publish the model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate, union_with_label
from seatledger.plans import bookmark, increments
from seatledger.plans.publications import PublishSpec, build_daily_checks
from seatledger.plans.publishing import (
    define_published_reads,
    publish_tables,
    select_publish_specs,
)
from seatledger.plans.warehouse import (
    TableDefinition,
    TableDefinitions,
    get_upstream_tables,
    view,
)
from seatledger.run import Run
from seatledger.runtime import run_concurrently
from seatledger.settings import Settings
from seatledger.sources import payment_loader, search_loader, shop_loader, spend_loader
from seatledger.sources.raw_log import read_raw
from seatledger.sources.store import TableStore, TableVersion
from seatledger.staging.shop import DIMENSIONS, KEY_FIELDS
from seatledger.streaming import lookback

# Tables that must reflect shop changes within an hour.
HOURLY_TABLES = (
    "unified_venues",
    "unified_instructors",
    "unified_events",
    "unified_orders",
    "unified_order_items",
    "ticket_facts",
    "refund_facts",
    "payment_order_match",
    "seat_transfers",
    "customer_identity",
    "order_item_economics",
    "ticket_bookings",
    "daily_kpis",
    "orders_reconciliation",
)
CLICKSTREAM_TABLES = ("web_sessions", "purchase_bridge")
# Join of the two clickstream tables, materialized daily so that hourly runs avoid shuffling all sessions.
ORDER_CHANNELS_TABLE = "order_channels"
# Payments load once a day. The daily run materializes the typed rows so that hourly runs avoid parsing them again.
PAYMENT_TRANSACTIONS_TABLE = "payment_transactions"
# Spend not allocated to any event, published alongside the allocation for manual review.
UNALLOCATED_SPEND_TABLE = "unallocated_ad_spend"
# Staging tables, materialized so that an hourly run can look up the few rows that it needs.
LOOKUP_TABLES = ("shop_orders", *increments.ARCHIVE_TABLES)
_DAILY_RUN_DEPENDENCIES = (
    *CLICKSTREAM_TABLES,
    ORDER_CHANNELS_TABLE,
    PAYMENT_TRANSACTIONS_TABLE,
)
_BOOKMARKED_TABLES = (*HOURLY_TABLES, *LOOKUP_TABLES, *_DAILY_RUN_DEPENDENCIES)
DAILY_TABLES = (
    *HOURLY_TABLES,
    *CLICKSTREAM_TABLES,
    "search_daily_facts",
    "unified_ad_spend",
    "ad_spend_allocation",
    "paid_performance",
    "booking_curve",
    "event_economics",
    "event_peer_benchmarks",
    "customer_lifetime",
)


def run_daily(
    run: Run,
    definitions: TableDefinitions,
    full_refresh: bool = False,
    tables: Sequence[str] = DAILY_TABLES,
    shop_export: str | None = None,
) -> None:
    """Load all four sources and publish ``tables``; ``definitions`` is the lineage over the landed data.

    Loads resume from their watermarks and the clickstream tables from their last build. On empty storage,
    or with ``full_refresh``, all history is read. If a source fails to load, the build uses its existing raw log.
    The shop is loaded from the JSON pages in ``shop_export`` if given, otherwise from its landed change log.
    """

    def read_landed(name: str) -> DataFrame:
        return definitions[name].build()

    loaders = {
        "load.shop": lambda: _load_shop(
            run, definitions, shop_export, full_refresh, reload=DIMENSIONS
        ),
        "load.payments": lambda: payment_loader.load_payments(
            run, read_landed("payment_objects"), full_refresh, backfill_new=True
        ),
        "load.search": lambda: search_loader.load_landed_search(
            run, read_landed("search_rows"), full_refresh
        ),
        "load.spend": lambda: spend_loader.load_spend(run, read_landed("spend_files")),
    }
    run_concurrently(run.spark, lambda step: run.attempt(step, loaders[step]), loaders)

    model = definitions | _define_raw_log_sources(run.store)
    extra_tables = [
        PAYMENT_TRANSACTIONS_TABLE,
        *([UNALLOCATED_SPEND_TABLE] if "ad_spend_allocation" in tables else []),
    ]
    if set(HOURLY_TABLES) <= set(tables):
        extra_tables += LOOKUP_TABLES
    specs = increments.with_date_partitioning(
        run, select_publish_specs(run.settings, [*tables, *extra_tables])
    )
    for name in set(CLICKSTREAM_TABLES) & set(tables):
        model[name], specs[name] = _plan_clickstream_build(
            run, name, model[name], specs[name], full_refresh
        )
    excluded_tables = set(DAILY_TABLES) - set(tables)
    if excluded_tables.isdisjoint(CLICKSTREAM_TABLES):
        specs[ORDER_CHANNELS_TABLE] = PublishSpec()
    checks = build_daily_checks(run.settings)
    applicable_checks = {
        name: check
        for name, check in checks.items()
        if not excluded_tables & get_upstream_tables(model, check.inputs)
    }
    publish_tables(run, model, specs, applicable_checks)
    _bookmark_if_published(run, _BOOKMARKED_TABLES)


def run_hourly(
    run: Run,
    definitions: TableDefinitions,
    shop_export: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Load shop changes and refresh the downstream tables, without reading web hits or loading other sources.

    Only the affected rows are rebuilt, and only their partitions are written. The tables are fully rebuilt with
    ``full_refresh``, or if the last run left them out of sync. The archive and geographic areas are used as of the
    last full build.
    """
    run.attempt("load.shop", lambda: _load_shop(run, definitions, shop_export))
    model = (
        definitions
        | _define_raw_log_sources(run.store)
        | define_published_reads(run.store, _DAILY_RUN_DEPENDENCIES)
    )
    changes_df = (
        None if full_refresh else bookmark.changed_records(run, _BOOKMARKED_TABLES)
    )
    if changes_df is None:
        tables = (*HOURLY_TABLES, *LOOKUP_TABLES)
        publish_tables(
            run,
            model,
            increments.with_date_partitioning(
                run, select_publish_specs(run.settings, tables)
            ),
        )
        _bookmark_if_published(run, tables)
    elif changes_df.isEmpty():
        for name in HOURLY_TABLES:
            run.record(f"publish.{name}", "ok", 0, "unchanged")
    else:
        increments.apply_incremental_changes(run, model, changes_df)
        _bookmark_if_published(run, increments.PARTITION_DATE_EXPRS)


def count_published_rows(
    store: TableStore, tables: Sequence[str] = DAILY_TABLES
) -> DataFrame:
    """Return the row count of each published table, read from storage."""
    counts = run_concurrently(
        store.spark,
        lambda name: aggregate(store.read(name), [], "count(*) AS row_count"),
        tables,
    )
    return union_with_label("table_name", dict(zip(tables, counts, strict=True)))


def _bookmark_if_published(run: Run, tables: Iterable[str]) -> None:
    if {f"publish.{name}" for name in tables} <= {
        step.step for step in run.steps if step.status == "ok"
    }:
        bookmark.set_bookmark(run, _BOOKMARKED_TABLES)


def _load_shop(
    run: Run,
    definitions: TableDefinitions,
    shop_export: str | None,
    full_refresh: bool = False,
    reload: Sequence[str] = (),
) -> int:
    if shop_export is None:
        return shop_loader.load_changes(
            run, definitions["shop_log"].build(), full_refresh
        )
    return shop_loader.load_export(
        run, shop_export, KEY_FIELDS if full_refresh else reload
    )


def _define_raw_log_sources(store: TableStore) -> TableDefinitions:
    """Return source definitions that read from the raw logs instead of the landed data."""
    return {
        "shop_log": view(partial(read_raw, store, shop_loader.SOURCE)),
        "payment_log": view(partial(read_raw, store, payment_loader.SOURCE)),
        "clean_payments": view(partial(payment_loader.stored_clean_objects, store)),
        "search_statements": view(partial(search_loader.stored_statements, store)),
        "accepted_spend": view(partial(spend_loader.stored_rows, store)),
    }


def _plan_clickstream_build(
    run: Run,
    name: str,
    full_definition: TableDefinition,
    spec: PublishSpec,
    full_refresh: bool,
) -> tuple[TableDefinition, PublishSpec]:
    """Return a clickstream table's definition and spec, building incrementally from recent shards where possible."""
    days = (
        None
        if full_refresh
        else _get_lookback_days(run.store.current(name), run.settings)
    )
    label = {"day": run.settings.today.isoformat(), "lookback_days": days}
    if days is None:
        return full_definition, replace(
            spec, complete=lambda draft: replace(draft, label=label)
        )
    build_increment, merge_with_existing = {
        "web_sessions": (lookback.recent_sessions, run.store.overwriting_partitions),
        "purchase_bridge": (lookback.unseen_purchases, run.store.appending),
    }[name]
    settings = replace(run.settings, lookback_days=days)
    incremental_definition = view(
        lambda web_hits: build_increment(web_hits, run.store.read(name), settings),
        "web_hits",
    )
    return incremental_definition, replace(
        spec, complete=lambda draft: replace(merge_with_existing(draft), label=label)
    )


def _get_lookback_days(
    current_version: TableVersion | None, settings: Settings
) -> int | None:
    """Return the number of days to rebuild, or None for a full rebuild.

    A same-day rerun reuses the previous lookback window, and missed days extend the window so they are backfilled.
    """
    if current_version is None:
        return None
    if current_version.label is None:
        return settings.lookback_days
    days_since_build = (
        settings.today - date.fromisoformat(current_version.label["day"])
    ).days
    return (
        current_version.label["lookback_days"]
        if days_since_build == 0
        else settings.lookback_days + max(days_since_build - 1, 0)
    )
