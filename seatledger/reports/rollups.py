"""Dashboard rollups of the marts. Ratios are computed from sums rather than by averaging row-level ratios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, tally
from seatledger.functions.sql import literal
from seatledger.models.customers import IS_IDENTIFIED_PURCHASE
from seatledger.operators.relational import aggregate


def compute_monthly_kpis(kpis: DataFrame) -> DataFrame:
    """Compute monthly KPIs overall, by channel and by metro. The conversion rate excludes unreliable days."""
    stack_expr = "stack(3, 'all', 'all', 'channel', channel_group, 'metro', metro_key) AS (dimension, group_value)"
    cvr = f"try_divide({tally('channel_ticket_orders', 'NOT unreliable')}, {tally('sessions', 'NOT unreliable')})"
    return aggregate(
        kpis.selectExpr("*", stack_expr),
        ["trunc(business_date, 'month') AS month_start", "dimension", "group_value"],
        *(
            f"sum({column}) AS {column}"
            for column in ("sessions", "orders", "ticket_orders", "seats")
        ),
        f"{sum_money('net_revenue')} AS net_revenue",
        f"try_divide({sum_money('ticket_net_revenue')}, sum(ticket_orders)) AS ticket_aov",
        f"IF(dimension = 'metro', NULL, {cvr}) AS cvr",
    )


def compute_campaign_returns(performance: DataFrame) -> DataFrame:
    """Compute each ad platform's performance totals, ROAS and CPA by campaign and by metro."""
    stack_expr = "stack(2, 'campaign', campaign_key, 'metro', metro_key) AS (dimension, group_value)"
    totals = aggregate(
        performance.selectExpr("*", stack_expr),
        ["dimension", "platform", "group_value"],
        f"{sum_money('spend')} AS spend",
        *(
            f"sum({column}) AS {column}"
            for column in ("impressions", "clicks", "sessions", "orders")
        ),
        f"{sum_money('net_revenue')} AS net_revenue",
        f"{sum_money('contribution')} AS contribution",
    )
    return totals.selectExpr(
        "*",
        "try_divide(net_revenue, spend) AS roas",
        "try_divide(spend, orders) AS cpa",
    )


def compare_year_over_year(
    orders: DataFrame,
    start_date: date = date(2026, 6, 23),
    end_date: date = date(2026, 9, 17),
) -> DataFrame:
    """Aggregate orders and revenue by shop era and order type for a date range and the same range a year earlier."""
    date_filter = " OR ".join(
        f"business_date BETWEEN add_months({literal(start_date)}, {offset}) AND add_months({literal(end_date)}, {offset})"
        for offset in (0, -12)
    )
    return aggregate(
        orders.filter(date_filter),
        ["CAST(year(business_date) AS BIGINT) AS order_year", "era", "order_type"],
        "count(*) AS orders",
        f"{sum_money('gross_revenue', places=2)} AS gross_revenue",
    )


def build_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so each window partition has at most one row per calendar month.
    """
    customer_months = aggregate(
        orders.filter(f"{IS_IDENTIFIED_PURCHASE} AND business_date IS NOT NULL"),
        ["customer_hash", "trunc(business_date, 'month') AS month"],
        "count(*) AS orders",
        f"{sum_money('net_revenue')} AS net_revenue",
    )
    cohorts = aggregate(
        customer_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_hash) AS cohort_month"
        ),
        [
            "cohort_month",
            "CAST(months_between(month, cohort_month) AS BIGINT) AS months_since",
        ],
        "count(*) AS customers",
        "sum(orders) AS orders",
        f"{sum_money('net_revenue')} AS net_revenue",
    )
    cohorts_with_size = cohorts.selectExpr(
        "*",
        "min_by(customers, months_since) OVER (PARTITION BY cohort_month) AS cohort_size",
    )
    return cohorts_with_size.selectExpr("*", "customers / cohort_size AS retention")
