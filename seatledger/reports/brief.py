"""Metrics for the morning report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import (
    sum_money,
    ratio_or_zero,
    round_amount,
    tally,
    total,
)
from seatledger.functions.sql import literal
from seatledger.models.sessions import CHANNEL_RULES
from seatledger.operators.ranking import top_n_rows
from seatledger.operators.relational import (
    aggregate,
    merge_metrics_by_key,
    create_local_table,
)
from seatledger.reports.periods import (
    PERIODS,
    in_period,
    in_trend_window,
    get_trend_dates,
)
from seatledger.settings import Settings

# Maps each comparison to its (current, prior) periods.
COMPARISONS = {"day": ("yesterday", "week_ago"), "week": ("last_7", "prior_7")}

_SUMMED_METRICS = ("sessions", "orders", "revenue")


def recent_bridge(
    bridge: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Filter the purchase bridge to orders placed within the trend window."""
    return bridge.join(
        orders.filter(in_trend_window("business_date", settings)),
        "order_key",
        "left_semi",
    )


def recent_sessions(
    sessions: DataFrame, bridge: DataFrame, settings: Settings
) -> DataFrame:
    """Select the report's columns for sessions in the trend window and older sessions linked to its orders."""
    order_sessions = bridge.selectExpr("session_key", "true AS has_order").distinct()
    flagged = sessions.join(order_sessions, "session_key", "left")
    report_sessions = flagged.filter(
        f"has_order OR {in_trend_window('session_date', settings)}"
    )
    return report_sessions.select(
        "session_key", "session_date", "era", "channel_group", "engaged"
    )


def headline(kpis: DataFrame, settings: Settings) -> DataFrame:
    """Compare the five headline metrics week over week, for yesterday and the last 7 days.

    A period's conversion rate is null if tracking was unreliable on any of its days.
    """
    metric_exprs = (
        f"{_metrics_map_expr(in_period('business_date', period, settings))} AS {period}"
        for period in PERIODS
    )
    stack_args = ", ".join(
        f"'{name}', {current}, {prior}"
        for name, (current, prior) in COMPARISONS.items()
    )
    return (
        aggregate(
            kpis.filter(in_trend_window("business_date", settings)), [], *metric_exprs
        )
        .selectExpr(
            f"stack({len(COMPARISONS)}, {stack_args}) AS (comparison, now, before)"
        )
        .selectExpr("comparison", "before", "explode(now) AS (metric, current_value)")
        .selectExpr(
            "comparison",
            "metric",
            "current_value",
            "before[metric] AS prior_value",
            "try_divide(current_value - prior_value, prior_value) AS change",
            "IF(prior_value = 0, IF(current_value = 0, 'n/a', 'new'), NULL) AS change_note",
        )
    )


def _metrics_map_expr(condition: str) -> str:
    sessions = tally("sessions", condition)
    orders = tally("ticket_orders", condition)
    return f"""map(
        'sessions', CAST({sessions} AS DOUBLE),
        'orders', CAST({orders} AS DOUBLE),
        'revenue', {sum_money("net_revenue", condition)},
        'cvr', IF(count_if({condition} AND unreliable) > 0, NULL, {ratio_or_zero(orders, sessions)}),
        'ticket_aov', {ratio_or_zero(sum_money("ticket_net_revenue", condition), orders)})"""


def alerts(
    comparisons: DataFrame, drop_threshold: float = 0.25, min_sessions: int = 200
) -> DataFrame:
    """Evaluate every alert for each ``headline`` comparison, including rows for alerts that did not fire."""
    shortfall = round_amount(
        f"prior_value * {literal(1 - drop_threshold)} - current_value", 8
    )
    drop_alerts = comparisons.filter(f"metric IN {_SUMMED_METRICS}").selectExpr(
        "comparison",
        "concat(metric, '_down') AS alert",
        f"prior_value != 0 AND {shortfall} > 0 AS fired",
        "current_value",
        "prior_value",
    )
    tracking_alerts = aggregate(
        comparisons,
        ["comparison"],
        f"bool_or(metric = 'sessions' AND current_value >= {min_sessions}) AS busy",
        "bool_or(metric = 'orders' AND current_value = 0) AS unsold",
        "bool_or(metric = 'cvr' AND (current_value IS NULL OR prior_value IS NULL)) AS withheld",
    ).selectExpr(
        "comparison",
        "stack(2, 'zero_orders', busy AND unsold, 'unreliable_tracking', withheld) AS (alert, fired)",
    )
    return drop_alerts.unionByName(tracking_alerts, allowMissingColumns=True)


def channel_breakdown(
    kpis: DataFrame, settings: Settings, period: str = "yesterday"
) -> DataFrame:
    """Aggregate a period's sessions, ticket orders and revenue by channel, zero-filling inactive channels."""
    channel_rows = [(name,) for name in (*CHANNEL_RULES, "Other", "Unattributed")]
    metrics = aggregate(
        kpis.filter(in_period("business_date", period, settings)),
        ["channel_group"],
        "sum(sessions) AS sessions",
        "sum(ticket_orders) AS ticket_orders",
        f"{sum_money('net_revenue')} AS net_revenue",
    )
    channels = create_local_table(
        kpis.sparkSession, channel_rows, "channel_group string"
    )
    return channels.join(metrics, "channel_group", "left").fillna(0)


def trend_series(
    kpis: DataFrame, search_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Return daily traffic, ticket orders and search ad metrics for the last 28 days, filling missing dates."""
    date_spine = create_local_table(
        kpis.sparkSession,
        [(day,) for day in get_trend_dates(settings)],
        "report_date date",
    )
    site_metrics = aggregate(
        kpis.filter(in_trend_window("business_date", settings)),
        ["business_date AS report_date"],
        "sum(sessions) AS sessions",
        "sum(ticket_orders) AS ticket_orders",
    )
    ad_metrics = aggregate(
        search_stats.filter(in_trend_window("report_date", settings)),
        ["report_date"],
        "sum(cost_micros) / 1E6 AS ad_cost",
        "sum(clicks) AS ad_clicks",
        f"{total('conversions')} AS ad_conversions",
    )
    return merge_metrics_by_key(["report_date"], date_spine, site_metrics, ad_metrics)


def top_landing_pages(
    sessions: DataFrame,
    bridge: DataFrame,
    orders: DataFrame,
    settings: Settings,
    period: str = "yesterday",
    limit: int = 8,
) -> DataFrame:
    """Return a period's top landing pages by sessions, with those sessions' ticket orders regardless of order date."""
    ticket_orders = bridge.join(
        orders.filter("order_type = 'ticket'").select("order_key"), "order_key"
    )
    order_counts = aggregate(
        ticket_orders, ["session_key"], "count(*) AS ticket_orders"
    )
    page_metrics = aggregate(
        sessions.filter(in_period("session_date", period, settings)).join(
            order_counts, "session_key", "left"
        ),
        ["landing_page_path"],
        "count(*) AS sessions",
        f"{tally('ticket_orders')} AS ticket_orders",
    )
    return top_n_rows(
        page_metrics, "sessions DESC, landing_page_path NULLS LAST", limit
    )
