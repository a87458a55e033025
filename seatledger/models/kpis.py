"""The daily KPI mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, tally
from seatledger.functions.sql import is_in
from seatledger.models.attribution import with_channel
from seatledger.operators.relational import aggregate, union_by_name
from seatledger.settings import DEFAULTS, Settings

GRAIN = ("business_date", "era", "channel_group", "metro_key")

# Per-order expressions that are summed into the count and monetary metrics.
_ORDER_COUNTS = {
    "orders": "1",
    "ticket_orders": "IF(order_type = 'ticket', 1, 0)",
    "new_customers": "IF(is_first_order, 1, 0)",
    "seats": "seats",
}
_ORDER_MONEY = {
    "gross_revenue": "gross_revenue",
    "net_revenue": "net_revenue",
    "ticket_net_revenue": "IF(order_type = 'ticket', net_revenue, 0)",
    "net_distributable": "net_distributable",
    "platform_share": "platform_share",
}


def daily_kpis(
    sessions: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate traffic and attributed orders by date, era, channel and metro.

    Sessions have no metro, so they are reported on the channel's null-metro row. That row also includes the
    channel's ticket orders across all metros, so it is the only row with a meaningful conversion rate.
    """
    traffic = aggregate(
        sessions,
        ["session_date AS business_date", "era", "channel_group"],
        "count(*) AS sessions",
        "count_if(engaged) AS engaged_sessions",
    )
    sales = aggregate(
        orders,
        GRAIN,
        *(
            f"{tally(expr, 'NOT is_transfer')} AS {name}"
            for name, expr in _ORDER_COUNTS.items()
        ),
        *(
            f"{sum_money(expr, 'NOT is_transfer')} AS {name}"
            for name, expr in _ORDER_MONEY.items()
        ),
    )
    # Emit each sales row twice: once for its metro, and once with a null metro used only for the conversion rate.
    stacked_sales = sales.selectExpr(
        "* EXCEPT (metro_key)",
        "stack(2, metro_key, true, NULL, false) AS (metro_key, own)",
    )
    metrics = aggregate(
        union_by_name(traffic, stacked_sales),
        GRAIN,
        *(f"{tally(name)} AS {name}" for name in ("sessions", "engaged_sessions")),
        *(f"{tally(name, 'own')} AS {name}" for name in _ORDER_COUNTS),
        *(f"{sum_money(name, 'own')} AS {name}" for name in _ORDER_MONEY),
        f"IF(metro_key IS NULL, {tally('ticket_orders', 'NOT own')}, NULL) AS channel_ticket_orders",
    )
    return metrics.selectExpr(
        "*",
        f"{is_in('business_date', settings.unreliable_dates)} IS TRUE AS unreliable",
        "IF(unreliable, NULL, try_divide(channel_ticket_orders, sessions)) AS cvr",
        "try_divide(net_revenue, orders) AS aov",
    )


def channel_kpis(
    sessions: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily KPIs without metros, new customers or revenue shares. Requires no payment or geographic data."""
    orders_with_null_metro = orders.selectExpr("*", "CAST(NULL AS STRING) AS metro_key")
    return _compute_sales_kpis(
        sessions, orders_with_null_metro, channels, settings
    ).drop("metro_key")


def metro_kpis(
    sessions: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    metros: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily KPIs without new customers or revenue shares. Requires no payment data."""
    return _compute_sales_kpis(
        sessions, orders.join(metros, "order_key", "left"), channels, settings
    )


def _compute_sales_kpis(
    sessions: DataFrame, orders: DataFrame, channels: DataFrame, settings: Settings
) -> DataFrame:
    orders_with_defaults = orders.selectExpr(
        "*",
        "false AS is_first_order",
        "0D AS net_distributable",
        "0D AS platform_share",
    )
    kpis = daily_kpis(sessions, with_channel(orders_with_defaults, channels), settings)
    return kpis.drop("new_customers", "net_distributable", "platform_share")
