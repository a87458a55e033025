"""Yearly financial summaries for reconciliation against accounting records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, round_amount
from seatledger.functions.calendar import business_date, days_between
from seatledger.functions.sql import literal
from seatledger.models.payments import IS_CHARGE
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.settings import DEFAULTS, Settings


def summarise_ledger_by_year(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings by year, era and kind. Transferred seats are counted in the year of the transfer."""
    return aggregate(
        bookings,
        ["CAST(year(purchase_date) AS BIGINT) AS purchase_year", "era", "booking_kind"],
        "count(*) AS bookings",
        "sum(net_seats) AS net_seats",
        *(
            f"{sum_money(column)} AS {column}"
            for column in ("realized_revenue", "disputed_amount", "platform_share")
        ),
    )


def profile_charge_matches(
    matched_transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate charges by year and match method, with the implied percentage fee rate."""
    method_totals = aggregate(
        matched_transactions.filter(IS_CHARGE),
        ["CAST(year(business_date) AS BIGINT) AS charge_year", "match_method"],
        "count(*) AS charges",
        f"{sum_money('amount', places=2)} AS amount",
        f"{sum_money('fee', places=2)} AS fees",
    )
    return method_totals.selectExpr(
        "*",
        f"try_divide(fees - {literal(settings.estimated_fee_fixed)} * charges, amount) AS implied_fee_rate",
        "charges / sum(charges) OVER (PARTITION BY charge_year) AS year_share",
    )


def profile_transfer_lag(
    transfer_holds: DataFrame,
    seat_transfers: DataFrame,
    orders: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count transfer lines by year and outcome, with exact quartiles of the days from purchase to transfer.

    Spark's exact percentile keeps one count per distinct value. Lags are whole days, so memory use stays low.
    """
    transfer_revenue = aggregate(
        seat_transfers,
        ["transfer_item_key AS order_item_key"],
        f"{sum_money(round_amount('realized_revenue'))} AS revenue",
    )
    purchase_dates = orders.selectExpr(
        "order_key AS root_order_key", "business_date AS bought_on"
    )
    transfer_lines = join_skewed(
        transfer_holds.join(transfer_revenue, "order_item_key", "left"),
        purchase_dates,
        "root_order_key",
    ).selectExpr(
        "*",
        f"{business_date('transferred_at', settings)} AS moved_on",
        f"{days_between('bought_on', 'moved_on')} AS lag",
    )
    quartiles = "percentile(lag, array(0.25, 0.5, 0.75))"
    return aggregate(
        transfer_lines,
        ["CAST(year(moved_on) AS BIGINT) AS transfer_year"],
        "count(*) AS transfers",
        "count_if(seats_held > 0) AS holding",
        "count_if(is_superseded) AS superseded",
        "count_if(root_order_key IS NULL) AS rootless",
        f"{sum_money('revenue')} AS moved_revenue",
        *(
            f"{quartiles}[{index}] AS {name}"
            for index, name in enumerate(("lag_q1", "lag_median", "lag_q3"))
        ),
        "max(lag) AS lag_max",
    )
