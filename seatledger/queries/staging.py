"""Typed staging views of the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table, derive_tables
from seatledger.plans.publishing import publish_all
from seatledger.plans.warehouse import SharedInput
from seatledger.sources.spend_loader import quarantine
from seatledger.sources.store import TableStore
from seatledger.staging import payments, search, shop, spend_csv


def shop_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record in the shop's change log."""
    return shop.get_latest_records(derive_table(spark, data_dir, "shop_log"))


def stage_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's current paid and unpaid orders, with dollar amounts and parsed timestamps."""
    return pick(
        derive_table(spark, data_dir, "shop_orders"),
        """order_key updated_at order_number status source currency promo_code member_key customer_hash
        billing_city billing_state billing_zip legacy_order_id checkout_session_key created_at paid_at subtotal
        discount service_fee gift_card_applied total""",
    )


def stage_shop_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed tables for promo redemptions, gift cards, gift card transactions and checkouts."""
    return pick(
        shop.union_ledger_entries(
            *derive_tables(
                spark, data_dir, *(f"shop_{entity}" for entity in shop.LEDGERS)
            )
        ),
        """entity record_key order_key event_key gift_card_key checkout_session_key promo_code status
        transaction_type guest_count amount balance started_at""",
    )


def sanitize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current payment object as JSON with PII removed."""
    return payments.build_sanitized_payloads(
        derive_table(spark, data_dir, "clean_payments")
    ).drop("created")


def stage_payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed balance transactions and refund objects, and return the transactions."""
    transactions, _ = publish_all(
        spark, data_dir, "payment_transactions", "payment_refunds"
    )
    return transactions.drop("fetched_at")


def stage_payment_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processor's refund objects, each with its original charge."""
    return derive_table(spark, data_dir, "payment_refunds")


def stage_legacy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each archive order, with its account and parent order where present."""
    return derive_table(spark, data_dir, "archive_orders")


def stage_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive order lines with their product type."""
    return derive_table(spark, data_dir, "archive_lines")


def search_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish organic search facts as a combined table and one table per grain, and return the combined table."""
    grain_tables = (f"search_{grain}_daily" for grain in search.DIMENSION_SETS)
    return publish_all(spark, data_dir, "search_daily_facts", *grain_tables)[0]


def parse_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the campaign rows of all spend exports into a common schema; unparseable values become null."""
    return spend_csv.filter_campaign_rows(
        derive_table(spark, data_dir, "spend_records")
    )


def spend_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each spend export, quarantine the rejected ones and return all validation results."""
    validation_results = derive_table(spark, data_dir, SharedInput("spend_verdicts"))
    quarantine(TableStore(spark), validation_results)
    return validation_results


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hits in the daily shards into typed rows."""
    return derive_table(spark, data_dir, "hits").drop("region", "city")
