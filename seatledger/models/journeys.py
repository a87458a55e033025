"""Customer journeys: multi-touch attribution and the checkout funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import is_in
from seatledger.models.attribution import with_attributed_revenue
from seatledger.models.sessions import CHANNEL_RULES
from seatledger.operators.relational import aggregate, join_skewed, join_lookups_where
from seatledger.operators.running import with_running_totals
from seatledger.staging.hits import SESSION_KEY

ATTRIBUTION_MODELS = ("first_touch", "last_touch", "linear")
FUNNEL_EVENTS = ("view_item", "begin_checkout", "purchase")


def tracked_orders(
    orders: DataFrame, purchase_bridge: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return non-transfer orders with their session key, if any, and attributed revenue."""
    purchases = orders.filter("NOT is_transfer").select(
        "order_key", "business_date", "net_revenue"
    )
    return with_attributed_revenue(
        purchases.join(
            purchase_bridge.select("order_key", "session_key"), "order_key", "left"
        ),
        bookings,
    )


def multi_touch_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attribute daily orders and revenue to channels using the first-touch, last-touch and linear models.

    An order's touchpoints are its session and the visitor's earlier sessions. An order with no known session gets
    one unattributed touchpoint. Sessions carry running channel counts per visitor, so each order joins to one row
    regardless of history length. The counts are computed in buckets to limit skew from crawlers.
    """
    orders_with_history = join_lookups_where(
        orders,
        "session_key IS NOT NULL",
        {"session_key": _build_channel_histories(orders, sessions)},
    )
    weighted_orders = orders_with_history.selectExpr(
        "*",
        """explode(map(
            'first_touch', map(coalesce(first_channel, 'Unattributed'), 1D),
            'last_touch', map(coalesce(last_channel, 'Unattributed'), 1D),
            'linear', coalesce(channel_shares, map('Unattributed', 1D)))) AS (model, weights)""",
    ).selectExpr("*", "explode(weights) AS (channel_group, weight)")
    return aggregate(
        weighted_orders.filter("weight > 0"),
        ["business_date", "model", "channel_group"],
        "sum(weight) AS orders",
        *(
            f"coalesce(sum(weight * {amount}), 0) AS {amount}"
            for amount in ("net_revenue", "platform_share")
        ),
    )


def _build_channel_histories(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the first-touch channel, last-touch channel and cumulative channel shares of each converting session."""
    converting_session_keys = orders.select("session_key").dropna().distinct()
    buyers = (
        sessions.join(converting_session_keys, "session_key")
        .select("user_pseudo_id")
        .distinct()
    )
    buyer_sessions = join_skewed(sessions, buyers, "user_pseudo_id", "left_semi")
    channels = {
        f"earlier_{index}": name for index, name in enumerate([*CHANNEL_RULES, "Other"])
    }
    is_channel = {
        column: f"int(channel_group = '{name}')" for column, name in channels.items()
    }
    running_counts = with_running_totals(
        buyer_sessions,
        ["user_pseudo_id"],
        ["session_start_at", "session_key"],
        is_channel,
    )
    touch_count = f"(1 + {' + '.join(channels)})"
    first_touches = running_counts.filter(f"{touch_count} = 1").selectExpr(
        "user_pseudo_id", "channel_group AS first_channel"
    )
    shares = ", ".join(
        f"'{name}', ({column} + {is_channel[column]}) / {touch_count}"
        for column, name in channels.items()
    )
    return join_skewed(
        running_counts.join(converting_session_keys, "session_key"),
        first_touches,
        "user_pseudo_id",
    ).selectExpr(
        "session_key",
        "first_channel",
        "channel_group AS last_channel",
        f"map({shares}) AS channel_shares",
    )


def funnel_hits(hits: DataFrame) -> DataFrame:
    stage_hits = hits.filter(is_in("event_name", FUNNEL_EVENTS))
    return stage_hits.selectExpr(
        f"{SESSION_KEY} AS session_key", "event_name", "event_at"
    ).filter("session_key IS NOT NULL")


def checkout_funnel(sessions: DataFrame, stage_hits: DataFrame) -> DataFrame:
    """Count sessions that reached each funnel stage, both in any order and in sequence, by day and channel.

    A session completes the funnel in sequence if and only if a checkout falls between its first view and its last
    purchase, so there is no need to sort or collect each session's hits.
    """
    session_bounds = aggregate(
        stage_hits,
        ["session_key"],
        "min(IF(event_name = 'view_item', event_at, NULL)) AS first_view",
        "max(IF(event_name = 'purchase', event_at, NULL)) AS last_purchase",
    )
    is_checkout = "event_name = 'begin_checkout'"
    stage_flags = aggregate(
        join_skewed(stage_hits, session_bounds, "session_key", "inner"),
        ["session_key"],
        *(f"bool_or(event_name = '{name}') AS saw_{name}" for name in FUNNEL_EVENTS),
        "bool_or(event_name = 'view_item') AS reached_view_item",
        f"bool_or({is_checkout} AND event_at >= first_view) AS reached_begin_checkout",
        f"bool_or({is_checkout} AND event_at BETWEEN first_view AND last_purchase) AS reached_purchase",
    )
    stage_counts = aggregate(
        sessions.join(stage_flags, "session_key", "left"),
        ["session_date", "channel_group"],
        *(f"count(*) AS {prefix}_session" for prefix in ("saw", "reached")),
        *(
            f"count_if({prefix}_{name}) AS {prefix}_{name}"
            for prefix in ("saw", "reached")
            for name in FUNNEL_EVENTS
        ),
    )
    stages = ("session", *FUNNEL_EVENTS)
    previous_counts = ("NULL", *(f"reached_{stage}" for stage in stages))
    stack_args = ", ".join(
        f"'{stage}', saw_{stage}, reached_{stage}, {previous}"
        for stage, previous in zip(stages, previous_counts)
    )
    unpivot_expr = f"stack({len(stages)}, {stack_args}) AS (stage, sessions_seen, sessions_in_order, before)"
    return stage_counts.selectExpr(
        "session_date", "channel_group", unpivot_expr
    ).selectExpr(
        "* EXCEPT (before)",
        "before - sessions_in_order AS dropped",
        "try_divide(sessions_in_order, before) AS step_rate",
    )
