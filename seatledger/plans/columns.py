"""Column pruning for the largest shared tables: those at order, line or transaction grain.

Each table receives only the input columns listed here, so a missing column fails at planning time.
Inputs that are not listed are read and materialized with all their columns.
"""

from __future__ import annotations

from seatledger.models.economics import SEAT_AMOUNTS

_TRANSFERABLE_COLUMNS = (
    f"order_item_key seats fee_source refund_by_status {' '.join(SEAT_AMOUNTS)}"
)
_ATTRIBUTION_COLUMNS = (
    "order_key transfer_root_order_key net_distributable platform_share"
)
_DAILY_SALES_COLUMNS = "event_key sale_date net_seats realized_revenue refunded_amount disputed_amount platform_share"

COLUMNS_READ = {
    "paid_in_shop": {
        "shop_orders": """order_key source status created_at paid_at total discount service_fee gift_card_applied
            promo_code billing_city billing_state billing_zip""",
        "shop_order_items": "order_key item_type",
        "shop_refunds": "order_key status amount",
    },
    "unified_order_items": {
        "shop_order_items": """order_item_key order_key event_key ticket_key item_type status quantity unit_price
            line_total created_at""",
    },
    "payment_order_match": {
        "shop_orders": "order_key source status updated_at checkout_session_key order_number"
    },
    "order_payment_totals": {
        "payment_order_match": "order_key txn_type reporting_category source_object amount fee"
    },
    "orders_reconciliation": {
        "payment_order_match": "business_date txn_type match_method amount fee"
    },
    "customer_identity": {
        "shop_orders": "order_key source legacy_order_id customer_hash created_at",
        "payment_order_match": "order_key source_object created_at customer_hash",
    },
    "seat_moves": {"line_deductions": _TRANSFERABLE_COLUMNS},
    "order_item_economics": {
        "line_deductions": f"""{_TRANSFERABLE_COLUMNS} order_key era item_type event_key purchase_date service_fee is_cancelled
            order_status order_total order_has_priced_ticket""",
    },
    "ticket_bookings": {"customer_identity": "order_key customer_hash"},
    "event_bookings": {
        "bookings": """order_key event_key seats net_seats realized_revenue processing_fee fee_source
            net_distributable platform_share instructor_share""",
        "customer_identity": "order_key customer_hash",
    },
    "order_attribution": {"bookings": _ATTRIBUTION_COLUMNS},
    "session_purchases": {"bookings": _ATTRIBUTION_COLUMNS},
    "ad_spend_allocation": {"bookings": "event_key event_date sale_date net_seats"},
    "sales_curve": {"bookings": _DAILY_SALES_COLUMNS},
    "booking_curve": {"bookings": _DAILY_SALES_COLUMNS},
}
