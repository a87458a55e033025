"""Orders, payments, transfers, customers and line-item economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.functions.amounts import round_columns
from seatledger.models.economics import SEAT_AMOUNTS
from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table, derive_tables
from seatledger.plans.publishing import publish
from seatledger.reports import ledger, rollups


def unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders from both shops with type, seats, revenue and billing metro."""
    return pick(
        derive_table(spark, data_dir, "unified_orders"),
        """order_key era created_at business_date order_type seats gross_revenue refunded_amount net_revenue
        billing_metro_key""",
    )


def unified_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and unpaid order lines from both shops."""
    return pick(
        derive_table(spark, data_dir, "unified_order_items"),
        "order_item_key order_key era item_type event_key ticket_key quantity unit_price line_total status",
    )


def ticket_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop ticket with its order's era and business date."""
    return derive_table(spark, data_dir, "ticket_facts")


def refund_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop refund with its refund date and its order's era."""
    return derive_table(spark, data_dir, "refund_facts")


def payment_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance transaction with its matched order and match method."""
    return pick(
        derive_table(spark, data_dir, "payment_order_match"),
        "txn_id txn_type charge_id business_date amount fee order_key match_method customer_hash",
    )


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment processor's fees, refunds and disputes per order."""
    return derive_table(spark, data_dir, "order_payment_totals").drop("transactions")


def orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reconciliation mart, which compares daily orders and refunds with the processor's records."""
    return pick(
        publish(spark, data_dir, "orders_reconciliation"),
        """business_date era orders transfer_orders paid_orders matched_orders match_rate orders_amount charges
        adhoc_amount charged_amount processor_refunded fees variance_amount variance_pct refund_variance flagged""",
    )


def transfer_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each seat transfer to the paid order at the root of its transfer chain."""
    return pick(
        derive_table(spark, data_dir, "transfer_roots"),
        "order_key parent_order_key root_order_key depth",
    )


def seat_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket lines of transfer orders with the number of seats each still holds."""
    return pick(
        derive_table(spark, data_dir, "seat_transfers"),
        "order_item_key order_key event_key root_order_key transferred_at seats hold_rank seats_held is_superseded",
    )


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's pseudonymous customer ID and its identity source."""
    return derive_table(spark, data_dir, "customer_identity").drop("placed_at")


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each paid order as a transfer, the customer's first purchase or neither."""
    return pick(
        derive_table(spark, data_dir, "first_orders"),
        "order_key customer_hash identity_source transfer_root_order_key is_transfer is_first_order",
    )


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's allocated order discount and service fee, and its realized revenue."""
    amounts = round_columns("list_value", "discount", "service_fee", "realized_revenue")
    lines = derive_table(spark, data_dir, "line_revenue")
    return lines.selectExpr("order_item_key", "order_key", "seats", "weight", *amounts)


def line_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's allocated refunds, disputes and processing fees, and its cancellation flag."""
    return derive_table(spark, data_dir, "line_deductions").selectExpr(
        "order_item_key",
        *round_columns("refunded_amount"),
        "refund_by_status",
        *round_columns("disputed_amount", "processing_fee"),
        "fee_source",
        "is_cancelled",
    )


def transfer_seat_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats and amounts reallocated from each purchased line to each transfer line."""
    return derive_table(spark, data_dir, "seat_moves").selectExpr(
        "transfer_item_key",
        "root_item_key",
        "root_order_key",
        "seats_moved",
        *round_columns(*SEAT_AMOUNTS),
    )


def order_item_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each paid line's final economics after validating that transfers preserve total seats and amounts."""
    return pick(
        publish(spark, data_dir, "order_item_economics"),
        """order_item_key order_key era item_type event_key booking_kind transfer_root_order_key seats
        realized_revenue discount refunded_amount disputed_amount processing_fee fee_source net_distributable
        platform_share instructor_share""",
    )


def ticket_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bookings fact table: one row per ticket line with customer, timing, seats and revenue split."""
    return pick(
        publish(spark, data_dir, "ticket_bookings"),
        """order_item_key order_key event_key era booking_kind transfer_root_order_key customer_hash purchase_date
        sale_date days_before_event seats net_seats is_cancelled realized_revenue refunded_amount disputed_amount
        processing_fee fee_source net_distributable platform_share instructor_share""",
    )


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer table: lifetime orders, seats, revenue, home metro and acquisition channel."""
    return pick(
        publish(spark, data_dir, "customer_lifetime"),
        """customer_hash lifetime_orders is_repeat first_purchase_date last_purchase_date eras_seen is_surrogate
        first_era first_order_channel days_to_second_order lifetime_events lifetime_seats lifetime_net_revenue
        lifetime_platform_share home_metro_key""",
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return rollups.build_retention_cohorts(
        derive_table(spark, data_dir, "customer_orders")
    )


def like_for_like_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders and revenue over the same summer weeks before and after the migration."""
    return rollups.compare_year_over_year(derive_table(spark, data_dir, "paid_orders"))


def ledger_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, disputes, platform share and seats by year, era and booking kind."""
    return ledger.summarise_ledger_by_year(derive_table(spark, data_dir, "bookings"))


def charge_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile charges by year and match method, including the effective fee rate."""
    return ledger.profile_charge_matches(
        derive_table(spark, data_dir, "payment_order_match")
    )


def transfer_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transfers by year and outcome, including the amount transferred and days since purchase."""
    return ledger.profile_transfer_lag(
        *derive_tables(spark, data_dir, "seat_holds", "seat_moves", "paid_orders")
    )


def abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each checkout's outcome, its unpaid value and the customer's next paid order."""
    return publish(spark, data_dir, "abandoned_checkouts")
