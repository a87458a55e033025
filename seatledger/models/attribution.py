"""Attribute orders to channels and campaigns.

Attribution is based on the original purchase: revenue from a seat that is later transferred stays attributed to
the order that paid for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money
from seatledger.functions.sql import coalesce_to_zero
from seatledger.models.economics import PURCHASE_ORDER_KEY
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import aggregate, join_skewed, join_lookups_where


def order_channels(bridge: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each tracked order's session and, if that session is known, its channel."""
    tracked_orders = bridge.select("order_key", "session_key")
    return join_skewed(
        tracked_orders, sessions.select("session_key", "channel_group"), "session_key"
    )


def order_metros(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Return each order's metro from a class it booked, falling back to its billing address."""
    order_events = aggregate(
        items.filter("item_type = 'ticket'"),
        ["order_key"],
        "min(event_key) AS event_key",
    )
    class_metros = join_skewed(
        order_events, events.select("event_key", "metro_key"), "event_key", "inner"
    )
    orders_with_metro = orders.join(class_metros, "order_key", "left")
    return orders_with_metro.selectExpr(
        "order_key", "coalesce(metro_key, billing_metro_key) AS metro_key"
    )


def with_channel(orders: DataFrame, channels: DataFrame) -> DataFrame:
    return orders.join(channels, "order_key", "left").fillna(
        {"channel_group": "Unattributed"}
    )


def with_attributed_revenue(orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``net_distributable`` and ``platform_share``, summed over the seats that each order paid for."""
    revenue_by_order = aggregate(
        bookings,
        [f"{PURCHASE_ORDER_KEY} AS order_key"],
        f"{sum_money('net_distributable')} AS net_distributable",
        f"{sum_money('platform_share')} AS platform_share",
    )
    orders_with_revenue = orders.join(revenue_by_order, "order_key", "left")
    return orders_with_revenue.selectExpr(
        *orders.columns, *coalesce_to_zero("net_distributable", "platform_share")
    )


def order_attribution(
    orders: DataFrame, channels: DataFrame, metros: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Enrich orders with their session, channel, metro and attributed revenue."""
    return with_attributed_revenue(
        with_channel(orders, channels).join(metros, "order_key", "left"), bookings
    )


def session_campaigns(sessions: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Map paid sessions to ad campaigns, using the click id for search and the campaign tag for social."""
    latest_clicks = first_per_key(
        ad_clicks.filter("gclid IS NOT NULL"),
        ["gclid"],
        "report_date DESC, campaign_id",
    )
    is_search = "(gclid IS NOT NULL OR ads_campaign_id IS NOT NULL)"
    is_social = "(channel_group = 'Paid Social' AND campaign IS NOT NULL)"
    paid_sessions = sessions.filter(f"{is_search} OR {is_social}")
    paid_sessions = join_lookups_where(
        paid_sessions,
        "gclid IS NOT NULL",
        {"gclid": latest_clicks.select("gclid", "campaign_id")},
    )
    candidates_expr = f"""stack(2,
        {is_search}, 'google', coalesce(CAST(campaign_id AS STRING), ads_campaign_id),
        {is_social}, IF(contains(lower(source), 'pinterest'), 'pinterest', 'meta'), lower(trim(campaign)))"""
    candidates = paid_sessions.selectExpr(
        "session_key",
        "session_date",
        f"{candidates_expr} AS (applies, platform, campaign_key)",
    )
    return candidates.filter("applies").select(
        "session_key", "platform", "session_date", "campaign_key"
    )
