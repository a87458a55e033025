"""Data quality audits of the sources and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.audits import conservation, integrity, second_opinion, sources
from seatledger.models.customers import build_purchase_history
from seatledger.models.transfers import with_transfer_flag
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import (
    aggregate,
    union_with_label,
    pick,
    union_by_name,
)
from seatledger.plans.lineage import derive_table, derive_tables
from seatledger.plans.publishing import publish
from seatledger.plans.warehouse import SharedInput
from seatledger.runtime import materialize
from seatledger.settings import DEFAULTS
from seatledger.sources.store import TableStore
from seatledger.staging import payments, shop


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate a uniqueness constraint."""
    tables = (
        "legacy_orders",
        "legacy_lines",
        "event_catalog",
        "ad_clicks",
        "social_spend",
        "unified_ad_spend",
    )
    return sources.find_duplicate_keys(*derive_tables(spark, data_dir, *tables))


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shop records with missing or unknown values and return the counts per rule."""
    rule_results = derive_table(spark, data_dir, SharedInput("column_verdicts"))
    TableStore(spark).publish(
        "column_rule_findings", rule_results.filter("failed").drop("failed")
    )
    return sources.summarize_column_rules(rule_results)


def audit_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keys of malformed payloads and stale records and return the counts per entity."""
    shop_log = derive_table(spark, data_dir, "shop_log")
    errors = sources.find_raw_payload_errors(
        shop_log, shop.get_latest_records(shop_log), DEFAULTS
    )
    findings = TableStore(spark).publish("raw_payload_findings", errors)
    summary = sources.summarize_raw_payloads(shop_log, findings, DEFAULTS)
    return pick(
        summary,
        "entity recent_rows not_objects null_payloads record_keys stale_keys passed",
    )


def audit_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the IDs of payloads and the names of columns with suspected PII and return the counts."""
    staged_tables = {
        "stage_shop_orders": "shop_orders",
        "stage_payment_transactions": "payment_transactions",
        "unified_instructors": "unified_instructors",
    }
    raw, sanitized, *staged_dfs = derive_tables(
        spark, data_dir, "payment_objects", "clean_payments", *staged_tables.values()
    )
    columns = {
        name: df.columns for name, df in zip(staged_tables, staged_dfs, strict=True)
    }
    # Read the archive with its stored schema, since an explicit schema would hide unexpected columns.
    columns["legacy_posts"] = spark.read.parquet(
        f"{data_dir}/legacy_posts.parquet"
    ).columns
    scans = {
        "landed_payload": sources.scan_payloads_for_pii(
            first_per_key(raw, payments.OBJECT_KEYS, payments.LATEST_FETCH_ORDER),
            "body",
        ),
        "stored_payload": sources.scan_payloads_for_pii(
            payments.build_sanitized_payloads(sanitized), "payload"
        ),
        "column_name": sources.scan_columns_for_pii(spark, columns),
    }
    scan_results = materialize(union_with_label("scan", scans), "personal_data_scan")
    TableStore(spark).publish(
        "personal_data_findings", scan_results.filter("found").drop("found")
    )
    return aggregate(scan_results, ["scan", "target"], "count_if(found) AS findings")


def audit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source freshness for sessions, shop orders and search reports."""
    return sources.check_source_freshness(
        *derive_tables(spark, data_dir, "web_sessions", "shop_log", "search_rows"),
        DEFAULTS,
    )


def audit_search_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that query-level and page-level clicks are consistent with each site's totals."""
    return sources.search_grains(derive_table(spark, data_dir, "search_daily_facts"))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned tickets and bookings, and orders duplicated across the two shops."""
    tables = (
        "line_revenue",
        "transfer_roots",
        "shop_tickets",
        "event_catalog",
        "paid_orders",
        "shop_orders",
    )
    lines, transfer_roots, tickets, events, orders, shop_orders = derive_tables(
        spark, data_dir, *tables
    )
    # A booking's foreign keys are resolved before its amounts, so there is no need to read payments.
    bookings = materialize(
        with_transfer_flag(lines.filter("item_type = 'ticket'"), transfer_roots),
        "booking_links",
    )
    return union_by_name(
        integrity.tickets_without_event(tickets, events),
        integrity.broken_booking_links(bookings, events, orders),
        integrity.orders_in_both_shops(orders, shop_orders),
    )


def audit_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, lines and sessions that violate a row-level rule."""
    tables = ("paid_orders", "order_item_economics", "web_sessions")
    return integrity.find_row_violations(*derive_tables(spark, data_dir, *tables))


def audit_coverage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coverage thresholds by year or month for order matches, actual fees, resolved customers and charge keys."""
    tables = (
        SharedInput("customer_orders"),
        "order_payment_totals",
        SharedInput("bookings"),
        "payment_transactions",
    )
    return integrity.coverage_rates(
        *derive_tables(spark, data_dir, *tables, "line_deductions"), DEFAULTS
    )


def audit_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that four headline metrics are within their expected ranges."""
    orders, kpis, customer_orders = derive_tables(
        spark, data_dir, "paid_orders", "channel_kpis", "customer_orders"
    )
    return integrity.metric_bounds(
        orders, kpis, build_purchase_history(customer_orders)
    )


def audit_recent_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the last month on which orders and charges differ by more than 1%."""
    return integrity.recent_variances(
        derive_table(spark, data_dir, "orders_reconciliation"), DEFAULTS
    )


def audit_order_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders whose lines do not sum to the order amounts and return the totals per measure."""
    tables = (
        "order_item_economics",
        "line_deductions",
        "paid_orders",
        "order_payment_totals",
    )
    reconciliation = materialize(
        conservation.order_money(*derive_tables(spark, data_dir, *tables)),
        "order_money",
    )
    TableStore(spark).publish(
        "order_money_findings", reconciliation.filter("NOT passed").drop("passed")
    )
    return conservation.summarize_order_amounts(reconciliation)


def audit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that transfers preserve the total seats and amounts of each root order."""
    tables = ("order_item_economics", "seat_holds", "archive_lines", "line_deductions")
    return pick(
        conservation.transfer_balance(*derive_tables(spark, data_dir, *tables)),
        """root_order_key seats_bought seats_kept seats_held source_revenue modelled_revenue source_deductions
        modelled_deductions passed""",
    )


def audit_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily ad spend in the platform reports with the allocation and the mart."""
    tables = (
        "unified_ad_spend",
        "ad_stats",
        "social_spend",
        "ad_spend_allocation",
        "paid_performance",
    )
    return conservation.reconcile_spend(*derive_tables(spark, data_dir, *tables))


def audit_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the KPI mart, the event table and the booking curve with their fact tables."""
    fact_tables = ("session_channels", "flagged_orders", "bookings", "event_catalog")
    kpis, event_sales, sales_curve, sessions, orders, bookings, events = derive_tables(
        spark,
        data_dir,
        SharedInput("daily_kpis"),
        "event_sales",
        "sales_curve",
        *fact_tables,
    )
    return union_by_name(
        conservation.kpi_totals(kpis, sessions, orders, bookings),
        conservation.event_totals(event_sales, bookings),
        conservation.curve_closure(sales_curve, events, bookings),
    )


def payment_second_opinion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of charges, refunds and fees per order using only the processor's objects."""
    return second_opinion.compute_payment_control_totals(
        derive_table(spark, data_dir, "payment_objects")
    )


def audit_second_opinion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's matched fees and refunds with control totals from the processor's objects."""
    payment_objects, totals, shop_orders = derive_tables(
        spark, data_dir, "payment_objects", "order_payment_totals", "shop_orders"
    )
    return conservation.reconcile_payments(
        totals,
        second_opinion.compute_payment_control_totals(payment_objects),
        shop_orders,
    )


def audit_pinned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hand-calculated expected values against actuals, flagging any that are missing or out of tolerance."""
    return publish(spark, data_dir, "pin_verdicts")


def ledger_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, charges and events that the economics model cannot reconcile, and their totals by year."""
    return publish(spark, data_dir, "ledger_exceptions", "ledger_exceptions_by_year")
