"""Reconciliation of clickstream purchase tracking against paid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, total
from seatledger.functions.sql import literal
from seatledger.operators.relational import aggregate, join_skewed, merge_metrics_by_key
from seatledger.settings import DEFAULTS, Settings


def tracking_gaps(
    orders: DataFrame,
    purchases: DataFrame,
    bridge: DataFrame,
    sessions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily counts of untracked orders, orders with duplicate hits or lost attribution, and unmatched hits.

    ``orders`` must include ``is_transfer``, and ``purchases`` comes from ``purchase_hits``. Transfers and orders
    that predate the clickstream are not expected to have hits, but any they have still count as matched. Matched
    hits are reported on the order's business date regardless of when they fired, unmatched hits on their event date.
    """
    hits_by_order = aggregate(
        purchases.filter("order_key IS NOT NULL"),
        ["order_key"],
        "count(*) AS hits",
        "min(session_key) != max(session_key) AS in_several_sessions",
        f"{total('purchase_revenue')} AS reported",
    )
    unattributed_sessions = sessions.filter("is_phantom AND NOT inherited").select(
        "session_key"
    )
    unattributed_orders = join_skewed(
        bridge, unattributed_sessions, "session_key", "inner"
    ).selectExpr("order_key", "true AS lost_source")
    trackable_orders = orders.filter(
        f"NOT is_transfer AND business_date >= {literal(settings.hits_floor)}"
    )
    daily_orders = aggregate(
        trackable_orders.join(hits_by_order, "order_key", "left").join(
            unattributed_orders, "order_key", "left"
        ),
        ["business_date"],
        "count(*) AS orders",
        "count(hits) AS tracked_orders",
        "count_if(hits > 1) AS refired_orders",
        "count_if(in_several_sessions) AS multi_session_orders",
        "count_if(lost_source) AS lost_source_orders",
        f"{sum_money('gross_revenue')} AS gross_revenue",
        f"{sum_money('gross_revenue', 'hits IS NULL')} AS untracked_revenue",
        f"{sum_money('reported')} AS reported_revenue",
    )
    # Pre-aggregate so that the many hits with a null key or the same invalid key do not skew the join.
    daily_hits_by_key = aggregate(
        purchases,
        ["order_key", "event_date"],
        "count(*) AS hits",
        f"{total('purchase_revenue')} AS reported",
    )
    daily_unmatched_hits = aggregate(
        daily_hits_by_key.join(orders, "order_key", "left_anti"),
        ["event_date AS business_date"],
        "sum(hits) AS stray_hits",
        f"{sum_money('reported')} AS stray_revenue",
    )
    leading_columns = "business_date, orders, tracked_orders, refired_orders, multi_session_orders, lost_source_orders"
    return merge_metrics_by_key(
        ["business_date"], daily_orders, daily_unmatched_hits
    ).selectExpr(
        *leading_columns.split(", "),
        "try_divide(tracked_orders, orders) AS tracked_share",
        f"* EXCEPT ({leading_columns})",
    )
