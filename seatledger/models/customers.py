"""Customer identity resolution and lifetime value. Customers are identified only by a hash."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money
from seatledger.functions.calendar import days_between
from seatledger.functions.pseudonyms import account_surrogate
from seatledger.functions.sql import first_matching_label
from seatledger.models.economics import NET_OF_RETURNS
from seatledger.operators.ranking import first_per_key, mode_per_key, top_n_per_key
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    join_lookups_where,
    union_by_name,
)
from seatledger.runtime import materialize
from seatledger.staging import archive
from seatledger.staging.shop import IS_IMPORTED_ORDER, IS_NATIVE_ORDER

IS_IDENTIFIED_PURCHASE = "customer_hash IS NOT NULL AND NOT is_transfer"

_PURCHASE_SORT_ORDER = "created_at NULLS LAST, order_key"
# Identity sources for archive orders in priority order, each mapped to its candidate hash expression.
_ARCHIVE_CANDIDATES = {
    "stripe": "charge_hash",
    "cms_import": "import_hash",
    "woo_propagated": "account_hash",
    "woo_surrogate": account_surrogate("account_id"),
}


def resolve_identity(
    shop_orders: DataFrame,
    archive_orders: DataFrame,
    matched_payments: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    """Resolve ``customer_hash`` and ``identity_source`` for every shop and archive order, including unpaid ones.

    The archive has no email addresses, so the hash is derived from the order's charge, its imported copy or other
    orders on the same account. Transfers inherit the original purchaser's identity. ``placed_at`` is populated
    only for shop orders.
    """
    candidates = materialize(
        _collect_identity_candidates(
            shop_orders, archive_orders, matched_payments, roots
        ),
        "identity_evidence",
    )
    observed_hashes = candidates.selectExpr(
        "account_id", "coalesce(charge_hash, import_hash) AS account_hash"
    )
    account_hashes = mode_per_key(
        observed_hashes.filter("account_id IS NOT NULL"), ["account_id"], "account_hash"
    )

    transfers = candidates.filter("root_order_key IS NOT NULL").select(
        "order_key", "root_order_key"
    )
    root_candidates = candidates.selectExpr(
        "order_key AS root_order_key", "account_id", "charge_hash", "import_hash"
    )
    buyers = union_by_name(
        candidates.filter("root_order_key IS NULL"),
        join_skewed(transfers, root_candidates, "root_order_key"),
    )
    source_expr = first_matching_label(
        {
            "unresolved": "customer_hash IS NULL",
            "transfer_parent": "root_order_key IS NOT NULL",
            **{
                name: f"{candidate} IS NOT NULL"
                for name, candidate in _ARCHIVE_CANDIDATES.items()
            },
        }
    )
    return union_by_name(
        shop_orders.filter(IS_NATIVE_ORDER).selectExpr(
            "order_key",
            "customer_hash",
            "IF(customer_hash IS NULL, 'unresolved', 'cms') AS identity_source",
            "created_at AS placed_at",
        ),
        join_lookups_where(
            buyers, "account_id IS NOT NULL", {"account_id": account_hashes}
        ).selectExpr(
            "order_key",
            f"coalesce({', '.join(_ARCHIVE_CANDIDATES.values())}) AS customer_hash",
            f"{source_expr} AS identity_source",
        ),
    )


def _collect_identity_candidates(
    shop_orders: DataFrame,
    archive_orders: DataFrame,
    matched_payments: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    """Return each archive order with its account ID, transfer root and candidate hashes from charges and imports."""
    identified_charges = matched_payments.filter(
        "source_object = 'charge' AND customer_hash IS NOT NULL AND order_key IS NOT NULL"
    )
    latest_charges = first_per_key(
        identified_charges, ["order_key"], "created_at DESC, customer_hash"
    )
    import_hashes = aggregate(
        shop_orders.filter(IS_IMPORTED_ORDER),
        [f"{archive.order_key('legacy_order_id')} AS order_key"],
        "min(customer_hash) AS import_hash",
    )
    return (
        archive_orders.select("order_key", "account_id")
        .join(
            latest_charges.selectExpr("order_key", "customer_hash AS charge_hash"),
            "order_key",
            "left",
        )
        .join(import_hashes, "order_key", "left")
        .join(roots.select("order_key", "root_order_key"), "order_key", "left")
    )


def with_customer(orders: DataFrame, identity: DataFrame) -> DataFrame:
    return orders.join(identity, "order_key", "left")


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """Add ``is_first_order``, which is always false for transfers. Requires ``customer_hash`` and ``is_transfer``."""
    first_orders = first_per_key(
        orders.filter(IS_IDENTIFIED_PURCHASE), ["customer_hash"], _PURCHASE_SORT_ORDER
    )
    flagged = orders.join(
        first_orders.selectExpr("order_key", "true AS is_first"), "order_key", "left"
    )
    return flagged.selectExpr(
        "* EXCEPT (is_first)", "is_first IS NOT NULL AS is_first_order"
    )


def build_purchase_history(orders: DataFrame) -> DataFrame:
    """Aggregate each customer's order count, first and last purchase dates, and purchase eras."""
    return aggregate(
        orders.filter(IS_IDENTIFIED_PURCHASE),
        ["customer_hash"],
        "count(*) AS lifetime_orders",
        "count(*) > 1 AS is_repeat",
        "min(business_date) AS first_purchase_date",
        "max(business_date) AS last_purchase_date",
        "sort_array(collect_set(era)) AS eras_seen",
        "bool_and(identity_source = 'woo_surrogate') AS is_surrogate",
    )


def lifetime(
    orders: DataFrame, channels: DataFrame, bookings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return lifetime metrics per customer: purchase history from orders, and seats and revenue from bookings."""
    attendance = _summarize_attendance(bookings, events)
    return (
        build_purchase_history(orders)
        .join(
            _summarize_acquisition(orders.filter(IS_IDENTIFIED_PURCHASE), channels),
            "customer_hash",
            "left",
        )
        .join(attendance, "customer_hash", "left")
        .fillna(0, attendance.columns)
    )


def _summarize_attendance(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up each customer's bookings by event, then metro, then overall. The home metro has the most bookings."""
    attendance_filter = "customer_hash IS NOT NULL AND booking_kind != 'transfer_superseded' AND NOT fully_moved"
    attended = bookings.filter(attendance_filter).selectExpr(
        "*", "1 AS bookings", f"{NET_OF_RETURNS} AS net_revenue"
    )
    agg_exprs = (
        *(f"sum({count}) AS {count}" for count in ("bookings", "net_seats")),
        *(
            f"{sum_money(amount)} AS {amount}"
            for amount in ("net_revenue", "platform_share")
        ),
        "max(purchase_date) AS purchase_date",
    )
    event_totals = aggregate(attended, ["customer_hash", "event_key"], *agg_exprs)
    totals_with_metro = join_skewed(
        event_totals, events.select("event_key", "metro_key"), "event_key"
    )
    metro_sort_key = "struct(metro_key IS NULL, -bookings, purchase_date IS NULL, -unix_date(purchase_date), metro_key)"
    return aggregate(
        aggregate(
            totals_with_metro,
            ["customer_hash", "metro_key"],
            "count(event_key) AS events",
            *agg_exprs,
        ),
        ["customer_hash"],
        "sum(events) AS lifetime_events",
        "sum(net_seats) AS lifetime_seats",
        f"{sum_money('net_revenue')} AS lifetime_net_revenue",
        f"{sum_money('platform_share')} AS lifetime_platform_share",
        f"min_by(metro_key, {metro_sort_key}) AS home_metro_key",
    )


def _summarize_acquisition(purchases: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each customer's acquisition era and channel, and the days between their first and second orders."""
    first_two_orders = top_n_per_key(
        purchases, ["customer_hash"], _PURCHASE_SORT_ORDER, 2
    )

    def nth_order_expr(rank: int, column: str) -> str:
        return f"max(IF(place = {rank}, {column}, NULL))"

    return aggregate(
        first_two_orders.join(
            channels.select("order_key", "channel_group"), "order_key", "left"
        ),
        ["customer_hash"],
        f"{nth_order_expr(1, 'era')} AS first_era",
        f"{nth_order_expr(1, 'channel_group')} AS first_order_channel",
        f"{days_between(nth_order_expr(1, 'business_date'), nth_order_expr(2, 'business_date'))} AS days_to_second_order",
    )
