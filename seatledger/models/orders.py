"""Orders, line items, tickets and refunds across the current shop and the legacy archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount, tally, total
from seatledger.functions.calendar import business_date
from seatledger.functions.sql import first_matching_label, is_in
from seatledger.operators.ranking import build_crosswalk
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging.shop import IS_IMPORTED_ORDER, IS_NATIVE_ORDER, PAID_STATUSES

# Expected sum of a shop order's line items. The order total excludes gift card payments, so they are added back.
AMOUNT_COLLECTED = "coalesce(gross_revenue, 0) + coalesce(gift_card_applied, 0)"
IS_PAID_SHOP_ORDER = f"{IS_NATIVE_ORDER} AND {is_in('status', PAID_STATUSES)}"

_PURCHASED_AT = "coalesce(paid_at, created_at)"
_ORDER_ERA = f"IF({IS_IMPORTED_ORDER}, 'legacy', 'current') AS era"


def paid_in_shop(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return paid shop orders classified by item type, excluding orders imported from the archive."""
    item_counts = aggregate(
        items,
        ["order_key"],
        "count_if(item_type = 'ticket') AS seats",
        "count_if(item_type = 'giftCard') AS gifts",
    )
    refund_totals = aggregate(
        refunds.filter("status = 'Succeeded'"),
        ["order_key"],
        f"{total('amount')} AS refunds",
    )
    joined = (
        orders.filter(IS_PAID_SHOP_ORDER)
        .join(item_counts, "order_key", "left")
        .join(refund_totals, "order_key", "left")
    )
    order_type = first_matching_label(
        {"ticket": "seats > 0", "gift_card": "gifts > 0"}, "other"
    )
    return joined.selectExpr(
        "*",
        "'current' AS era",
        f"{order_type} AS order_type",
        "coalesce(refunds, 0) AS refunded",
    )


def paid_in_archive(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return paid archive orders classified by their highest-value product kind.

    The archive records refunds only as an order status.
    """
    is_kind = {
        kind: f"product_kind = '{kind}'"
        for kind in ("ticket", "gift_card", "materials")
    }
    line_totals = aggregate(
        lines,
        ["order_key"],
        f"{tally('quantity', is_kind['ticket'])} AS seats",
        *(
            f"{total('line_total', condition)} AS {kind}_value"
            for kind, condition in is_kind.items()
        ),
    )
    order_type = first_matching_label(
        {
            "ticket": "seats > 0 AND ticket_value >= greatest(gift_card_value, materials_value)",
            "gift_card": "gift_card_value > 0 AND gift_card_value >= materials_value",
            "materials": "materials_value > 0",
        },
        "other",
    )
    joined = (
        orders.filter("is_paid AND total >= 0")
        .drop("discount")
        .join(line_totals, "order_key", "left")
    )
    return joined.selectExpr(
        "*",
        "'legacy' AS era",
        f"{order_type} AS order_type",
        "IF(status = 'refunded', total, 0) AS refunded",
    )


def paid_orders(
    shop_orders: DataFrame, archive_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union paid shop and archive orders into a common schema, with one row per order.

    ``discount``, ``service_fee`` and ``gift_card_applied`` are order-level amounts populated only for shop orders.
    """
    return union_by_name(shop_orders, archive_orders).selectExpr(
        "order_key",
        "era",
        "status",
        "created_at",
        f"{business_date(_PURCHASED_AT, settings)} AS business_date",
        "order_type",
        "coalesce(seats, 0) AS seats",
        f"{round_amount('total')} AS gross_revenue",
        f"{round_amount('refunded')} AS refunded_amount",
        f"{round_amount('total - refunded')} AS net_revenue",
        "discount",
        "service_fee",
        "gift_card_applied",
        "promo_code",
        "billing_city",
        "billing_state",
        "billing_zip",
    )


def with_billing_metro(orders: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Add ``billing_metro_key``, looked up by the first five characters of the billing postal code."""
    metros = zip_metros.selectExpr("zip_code", "metro_key AS billing_metro_key")
    return join_skewed(
        orders.selectExpr("*", "left(billing_zip, 5) AS zip_code"), metros, "zip_code"
    ).drop("zip_code")


def order_items(
    shop_items: DataFrame,
    archive_lines: DataFrame,
    archive_orders: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return line items for all orders, paid or unpaid.

    Each archive line maps to at most one event, even if that event was imported twice.
    """
    event_crosswalk = build_crosswalk(events, "legacy_id", "event_key").toDF(
        "legacy_event_id", "event_key"
    )
    matched_lines = join_skewed(
        archive_lines, archive_orders.select("order_key"), "order_key", "left_semi"
    )
    common_columns = (
        "order_item_key",
        "order_key",
        "event_key",
        "quantity",
        "unit_price",
        "line_total",
    )
    item_type = first_matching_label(
        {"ticket": "product_kind = 'ticket'", "giftCard": "product_kind = 'gift_card'"},
        "other",
    )
    return union_by_name(
        shop_items.selectExpr(
            *common_columns,
            "'current' AS era",
            "item_type",
            "status",
            "ticket_key",
            "created_at",
        ),
        join_skewed(matched_lines, event_crosswalk, "legacy_event_id").selectExpr(
            *common_columns,
            "'legacy' AS era",
            f"{item_type} AS item_type",
            "'completed' AS status",
            "subtotal",
        ),
    )


def ticket_facts(
    tickets: DataFrame, shop_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ticket with its order's era and, for paid native shop orders, the business date."""
    business_date_expr = f"IF({IS_PAID_SHOP_ORDER}, {business_date(_PURCHASED_AT, settings)}, NULL) AS business_date"
    return join_skewed(
        tickets,
        shop_orders.selectExpr("order_key", "source", business_date_expr),
        "order_key",
    ).selectExpr(
        "ticket_key",
        "order_key",
        "event_key",
        "status",
        "transferred_from_ticket_key",
        _ORDER_ERA,
        "business_date",
    )


def refund_facts(
    refunds: DataFrame, shop_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop refund with its order's era, dated by the refund's completion time (creation time if null)."""
    return join_skewed(
        refunds, shop_orders.select("order_key", "source"), "order_key"
    ).selectExpr(
        "refund_key",
        "order_key",
        "ticket_key",
        "status",
        "amount",
        f"{business_date('coalesce(completed_at, created_at)', settings)} AS business_date",
        _ORDER_ERA,
    )
