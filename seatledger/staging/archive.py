"""Staging for the legacy shop's static archive of orders, order lines and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import join_skewed

PAID_STATUSES = ("completed", "processing", "refunded")

_PRODUCT_KINDS = {
    "ticket": "event_id IS NOT NULL",
    "gift_card": "lower(title) RLIKE 'gift card|gift certificate'",
}


def order_key(order_id: str) -> str:
    """Build the SQL expression for a legacy order key, prefixed to avoid collisions with the shop's GUIDs."""
    return f"concat('woo-', {order_id})"


def filter_posts_by_type(legacy_posts: DataFrame, post_type: str) -> DataFrame:
    return legacy_posts.filter(f"post_type = {literal(post_type)}")


def stage_orders(legacy_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order, mapping the sentinel ID 0 (guest or no parent) to null."""
    return first_per_key(
        legacy_orders, ["order_id"], "date_updated_gmt DESC"
    ).selectExpr(
        f"{order_key('order_id')} AS order_key",
        "order_id",
        "status",
        f"{is_in('status', PAID_STATUSES)} AS is_paid",
        "date_created_gmt AS created_at",
        "date_paid_gmt AS paid_at",
        "currency",
        "total",
        "discount_total AS discount",
        "nullif(customer_id, 0) AS account_id",
        f"{order_key('nullif(parent_id, 0)')} AS parent_order_key",
        "billing_city",
        "billing_state",
        "billing_postcode AS billing_zip",
    )


def stage_lines(legacy_lines: DataFrame, legacy_posts: DataFrame) -> DataFrame:
    """Deduplicate order lines and add the product kind and event ID; both are null for deleted products."""
    products = filter_posts_by_type(legacy_posts, "product").selectExpr(
        "post_id AS product_id",
        "CAST(event_id AS STRING) AS legacy_event_id",
        f"{first_matching_label(_PRODUCT_KINDS, 'materials')} AS product_kind",
    )
    lines = legacy_lines.drop("item_name").distinct()
    return join_skewed(lines, products, "product_id").selectExpr(
        "concat('woo-li-', line_id) AS order_item_key",
        f"{order_key('order_id')} AS order_key",
        "quantity",
        "total AS line_total",
        "subtotal",
        "try_divide(total, quantity) AS unit_price",
        "legacy_event_id",
        "product_kind",
    )
