"""Matching and daily reconciliation of payment processor transactions against orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, round_amount, total
from seatledger.functions.calendar import business_date, era
from seatledger.functions.sql import first_matching_label, is_in
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    join_lookups_where,
    pick,
    merge_metrics_by_key,
)
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging import archive
from seatledger.staging.shop import IS_NATIVE_ORDER, PAID_STATUSES

IS_CHARGE = is_in("txn_type", ("charge", "payment"))
MATCH_KEYS = ("checkout_session_key", "order_number")
ORDER_REFERENCE_KEYS = (*MATCH_KEYS, "legacy_order_id", "order_ref", "adhoc_key")
_REFUND_TYPES = ("refund", "payment_refund")
_DISPUTE_CATEGORIES = ("dispute", "dispute_reversal")
# Per-transaction expressions that are summed into order totals.
ORDER_AMOUNTS = {
    "fees": "fee",
    "refunded": f"IF({is_in('txn_type', (*_REFUND_TYPES, 'refund_failure'))}, -amount, NULL)",
    "disputed": f"IF({is_in('reporting_category', _DISPUTE_CATEGORIES)}, -amount, NULL)",
}

# Charge-to-order match methods and their order key expressions, highest priority first.
_MATCH_PRECEDENCE = {
    "checkout_session": "by_checkout_session_key",
    "order_number": "by_order_number",
    "woo_metadata": archive.order_key("legacy_order_id"),
    "woo_description": archive.order_key("order_ref"),
}


def build_order_lookups(shop_orders: DataFrame) -> dict[str, DataFrame]:
    """Build a deduplicated lookup for each shop match key, mapping each key value to one order."""
    # Prefer paid orders: an abandoned checkout can share its session key with the order that was eventually paid.
    paid_first = f"{is_in('status', PAID_STATUSES)} IS TRUE DESC, "
    lookups = {}
    for key, sort_prefix in zip(MATCH_KEYS, (paid_first, ""), strict=True):
        candidates = shop_orders.filter(f"{IS_NATIVE_ORDER} AND {key} IS NOT NULL")
        deduplicated = first_per_key(
            candidates, [key], f"{sort_prefix}updated_at DESC, order_key"
        )
        lookups[key] = deduplicated.selectExpr(key, f"order_key AS by_{key}")
    return lookups


def with_matched_order(
    transactions: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``order_key`` and ``match_method``, resolved from each transaction's own keys. Both are nullable."""
    match_conditions = {
        method: f"{order_key} IS NOT NULL"
        for method, order_key in _MATCH_PRECEDENCE.items()
    }
    return join_lookups_where(
        transactions, f"coalesce({', '.join(lookups)}) IS NOT NULL", lookups
    ).selectExpr(
        *transactions.columns,
        f"coalesce({', '.join(_MATCH_PRECEDENCE.values())}) AS order_key",
        f"{first_matching_label({**match_conditions, 'adhoc': 'adhoc_key IS NOT NULL'})} AS match_method",
    )


def match_orders(
    transactions: DataFrame, shop_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match transactions to orders, adding ``order_key``, ``match_method`` and ``business_date``.

    Each charge is matched using its earliest transaction. All transactions for that charge, including refunds
    and disputes, inherit that transaction's match and ``customer_hash``.
    """
    charge_transactions = transactions.filter(
        "source_object = 'charge' AND charge_id IS NOT NULL"
    )
    charges = first_per_key(charge_transactions, ["charge_id"], "created_at, txn_id")
    matched_charges = with_matched_order(charges, build_order_lookups(shop_orders))
    charge_lookup = pick(
        matched_charges, "charge_id order_key match_method customer_hash"
    )
    facts = pick(
        transactions,
        "txn_id created_at txn_type reporting_category amount fee net source_object charge_id",
    )
    return join_skewed(facts, charge_lookup, "charge_id").selectExpr(
        "* EXCEPT (match_method)",
        "coalesce(match_method, 'none') AS match_method",
        f"{business_date('created_at', settings)} AS business_date",
    )


def order_totals(matched_transactions: DataFrame) -> DataFrame:
    """Sum fees, refunds and disputes per order, net of failed refunds and dispute reversals."""
    return aggregate(
        matched_transactions.filter("order_key IS NOT NULL"),
        ["order_key"],
        *(
            f"{sum_money(amount, places=2)} AS {name}"
            for name, amount in ORDER_AMOUNTS.items()
        ),
        "count_if(source_object = 'charge') > 0 AS has_charge",
        "count(*) AS transactions",
    )


def reconcile(
    orders: DataFrame,
    totals: DataFrame,
    matched_transactions: DataFrame,
    refunds: DataFrame,
    settings: Settings = DEFAULTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Reconcile orders and refunds against processor transactions, grouping each source by its own business date.

    ``orders`` must include ``is_transfer``. Ad hoc charges have no order by design and are excluded from the
    comparison. Only current-era days are flagged, since the archive can no longer be corrected.
    """
    daily_orders = aggregate(
        orders.join(totals.select("order_key", "has_charge"), "order_key", "left"),
        ["business_date"],
        "count_if(NOT is_transfer) AS orders",
        "count_if(is_transfer) AS transfer_orders",
        "count_if(gross_revenue > 0) AS paid_orders",
        "count_if(gross_revenue > 0 AND has_charge) AS matched_orders",
        f"{sum_money('gross_revenue')} AS orders_amount",
    )
    is_adhoc = "match_method = 'adhoc'"
    daily_transactions = aggregate(
        matched_transactions,
        ["business_date"],
        f"count_if({IS_CHARGE}) AS charges",
        f"{sum_money('amount', f'{IS_CHARGE} AND {is_adhoc}')} AS adhoc_amount",
        f"{sum_money('amount', f'{IS_CHARGE} AND NOT {is_adhoc}')} AS charged_amount",
        f"{sum_money('-amount', is_in('txn_type', _REFUND_TYPES))} AS processor_refunded",
        f"{sum_money('fee')} AS fees",
    )
    daily_refunds = aggregate(
        refunds.filter("status = 'Succeeded'"),
        ["business_date"],
        f"{total('amount')} AS shop_refunded",
    )
    return merge_metrics_by_key(
        ["business_date"], daily_orders, daily_transactions, daily_refunds
    ).selectExpr(
        "* EXCEPT (shop_refunded)",
        f"{era('business_date', settings)} AS era",
        f"{round_amount('try_divide(matched_orders, paid_orders)')} AS match_rate",
        f"{round_amount('orders_amount - charged_amount')} AS variance_amount",
        f"{round_amount('try_divide(variance_amount, charged_amount)')} AS variance_pct",
        f"IF(era = 'current', {round_amount('shop_refunded - processor_refunded')}, NULL) AS refund_variance",
        f"(era = 'current' AND abs(variance_pct) > {tolerance}) IS TRUE AS flagged",
    )
