"""Exception reports listing records that the event economics model cannot account for, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, round_amount, tally
from seatledger.functions.sql import first_matching_label
from seatledger.models.customers import IS_IDENTIFIED_PURCHASE
from seatledger.models.payments import IS_CHARGE
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    join_lookups_where,
    union_with_label,
)


def ledger_exceptions(
    orders: DataFrame,
    totals: DataFrame,
    transactions: DataFrame,
    roots: DataFrame,
    lines: DataFrame,
    bookings: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one row per ``finding`` and affected order, transaction or event. ``orders`` must include customer columns."""
    gift_cards = lines.filter("era = 'legacy' AND item_type = 'giftCard'")
    findings = {
        "unresolved_customer": _find_unresolved_customers(orders, totals),
        "unpaid_seats": _find_unpaid_seats(bookings, roots),
        "gift_card_sale": _sum_by_record_key(
            gift_cards, "order_key", "realized_revenue"
        ),
        "charge_without_order": _find_unmatched_charges(transactions, orders),
        "undated_event": _find_undated_events(bookings, events),
    }
    return union_with_label("finding", findings).selectExpr(
        "finding",
        "record_key",
        "business_date",
        "detail",
        "seats",
        f"{round_amount('amount')} AS amount",
    )


def by_year(exceptions: DataFrame) -> DataFrame:
    return aggregate(
        exceptions,
        ["finding", "year(business_date) AS finding_year"],
        "count(*) AS records",
        f"{tally('seats')} AS seats",
        f"{sum_money('amount')} AS amount",
    )


def _sum_by_record_key(
    lines: DataFrame, key_col: str, amount_col: str, *agg_exprs: str
) -> DataFrame:
    min_date_expr = "min(purchase_date) AS business_date"
    return aggregate(
        lines,
        [f"{key_col} AS record_key"],
        min_date_expr,
        f"{sum_money(amount_col)} AS amount",
        *agg_exprs,
    )


def _find_unresolved_customers(orders: DataFrame, totals: DataFrame) -> DataFrame:
    unresolved_orders = orders.filter(
        "era = 'legacy' AND identity_source = 'unresolved'"
    )
    detail_expr = first_matching_label(
        {"free": "gross_revenue = 0", "charged": "has_charge"}, "no_charge"
    )
    return unresolved_orders.join(
        totals.select("order_key", "has_charge"), "order_key", "left"
    ).selectExpr(
        "order_key AS record_key",
        "business_date",
        f"{detail_expr} AS detail",
        "gross_revenue AS amount",
    )


def _find_unpaid_seats(bookings: DataFrame, roots: DataFrame) -> DataFrame:
    unpaid_bookings = bookings.filter("booking_kind = 'unpaid_zero_total'")
    orders = _sum_by_record_key(
        unpaid_bookings, "order_key", "realized_revenue", "sum(net_seats) AS seats"
    )
    transfers = roots.selectExpr(
        "order_key AS record_key", "'rootless_transfer' AS detail"
    )
    return orders.join(transfers, "record_key", "left").fillna({"detail": "no_parent"})


def _find_unmatched_charges(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    customers = (
        orders.filter(IS_IDENTIFIED_PURCHASE)
        .selectExpr("customer_hash", "'known_customer' AS detail")
        .distinct()
    )
    charges = transactions.filter(f"{IS_CHARGE} AND order_key IS NULL")
    return join_lookups_where(
        charges, "customer_hash IS NOT NULL", {"customer_hash": customers}
    ).selectExpr(
        "txn_id AS record_key",
        "business_date",
        "coalesce(detail, 'unknown_customer') AS detail",
        "amount",
    )


def _find_undated_events(bookings: DataFrame, events: DataFrame) -> DataFrame:
    undated_events = events.filter("era = 'legacy' AND event_date IS NULL").select(
        "event_key"
    )
    undated_bookings = join_skewed(
        bookings.filter("event_date IS NULL"), undated_events, "event_key", "left_semi"
    )
    return _sum_by_record_key(
        undated_bookings, "event_key", "platform_share", "sum(net_seats) AS seats"
    )
