"""Shop checkout outcomes, with the lost value and the customer's next order for abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount
from seatledger.functions.sql import first_matching_label, literal
from seatledger.models.orders import IS_PAID_SHOP_ORDER
from seatledger.operators.asof import find_next_events
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import join_lookups_where
from seatledger.settings import Settings
from seatledger.staging.shop import IS_NATIVE_ORDER

_SESSION_KEY = "checkout_session_key"
_IS_ABANDONED = "outcome IN ('unpaid_order', 'no_order')"


def checkout_outcomes(
    checkouts: DataFrame, shop_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per checkout session that has a checkout record or an order, with its ``outcome``.

    In order of precedence, the outcome is 'paid', 'open' (the seat hold has not expired), 'unpaid_order' or
    'no_order'. The checkout record's own status lags behind its order and is ignored. If a session has several
    orders, paid ones take priority, then the most recently updated.
    """
    records = checkouts.selectExpr(
        f"{_SESSION_KEY} AS record_key",
        f"lower({_SESSION_KEY}) AS {_SESSION_KEY}",
        f"* EXCEPT ({_SESSION_KEY})",
    )
    records = first_per_key(
        records, [_SESSION_KEY], "updated_at DESC, record_key"
    ).select(
        _SESSION_KEY,
        "created_at",
        "customer_hash",
        "event_key",
        "guest_count",
        "hold_expires_at",
    )
    native_orders = shop_orders.filter(
        f"{IS_NATIVE_ORDER} AND {_SESSION_KEY} IS NOT NULL"
    ).selectExpr("*", f"({IS_PAID_SHOP_ORDER}) IS TRUE AS paid")
    session_orders = first_per_key(
        native_orders, [_SESSION_KEY], "paid DESC, updated_at DESC, order_key"
    ).selectExpr(
        _SESSION_KEY,
        "order_key",
        "paid",
        "total",
        "created_at AS ordered_at",
        "customer_hash AS ordered_by",
    )
    is_hold_active = f"hold_expires_at > {literal(settings.as_of)}"
    outcome_expr = first_matching_label(
        {
            "paid": "paid",
            "open": is_hold_active,
            "unpaid_order": "order_key IS NOT NULL",
        },
        "no_order",
    )
    return records.join(session_orders, _SESSION_KEY, "full").selectExpr(
        _SESSION_KEY,
        "order_key",
        "coalesce(created_at, ordered_at) AS started_at",
        "coalesce(customer_hash, ordered_by) AS customer_hash",
        "event_key",
        "guest_count",
        f"{outcome_expr} AS outcome",
        "total",
    )


def abandoned_checkouts(
    outcomes: DataFrame, shop_orders: DataFrame, event_prices: DataFrame
) -> DataFrame:
    """Return all checkouts, with ``lost_value`` and the customer's ``next_order_key`` for the abandoned ones.

    The lost value is the order total, falling back to the guest count times the ticket price.
    """
    abandoned = outcomes.filter(_IS_ABANDONED).selectExpr(
        f"{_SESSION_KEY} AS id", "customer_hash AS key", "started_at AS at"
    )
    paid_orders = shop_orders.filter(IS_PAID_SHOP_ORDER).selectExpr(
        "order_key AS id", "customer_hash AS key", "created_at AS at"
    )
    next_orders = find_next_events(abandoned, paid_orders).toDF(
        _SESSION_KEY, "next_order_key"
    )
    with_prices = join_lookups_where(
        outcomes,
        f"{_IS_ABANDONED} AND event_key IS NOT NULL",
        {"event_key": event_prices},
    )
    lost_value_expr = f"IF({_IS_ABANDONED}, {round_amount('coalesce(total, guest_count * ticket_price)')}, NULL) AS lost_value"
    return with_prices.join(next_orders, _SESSION_KEY, "left").selectExpr(
        *outcomes.drop("total").columns, lost_value_expr, "next_order_key"
    )
