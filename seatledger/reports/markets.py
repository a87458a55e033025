"""Contribution after ad spend and revenue opportunities by market."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, round_amount, total
from seatledger.functions.sql import literal
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.reports.sellout import (
    MARKET,
    SOLD_OUT_EARLY,
    UNDERFILLED,
    compare_room_sizes,
)
from seatledger.settings import DEFAULTS, Settings

# Opportunity sizing assumptions. Tuples hold the (low, high) scenarios.
PRICE_RISE_DOLLARS = (5, 10)
EXTRA_SEATS_PER_EVENT = (4, 6)
RECOVERED_EMPTY_SEATS = 0.1
# A market's rooms are too small when the large-to-small room ratio of average seats sold reaches this threshold.
UNMET_DEMAND_RATIO = 1.5


def market_contribution(
    outcomes: DataFrame, venues: DataFrame, spend_allocation: DataFrame
) -> DataFrame:
    """Events by market and month, with the spend that no event absorbed as the market '(unallocated)'.

    Spend and contribution cover only events with spend data, and are null without any: unknown is not free.
    """
    venue_outcomes = join_skewed(
        outcomes, venues.select("venue_key", "city", "state"), "venue_key"
    )
    market_totals = aggregate(
        venue_outcomes,
        ["trunc(event_date, 'month') AS month_start", f"{MARKET} AS market"],
        "count(*) AS events",
        "count(ad_spend) AS covered_events",
        "sum(seats_sold) AS seats_sold",
        f"{sum_money('platform_share')} AS platform_share",
        *(
            f"IF(count(ad_spend) > 0, {sum_money(column)}, NULL) AS {column}"
            for column in ("ad_spend", "contribution")
        ),
    )
    unallocated = aggregate(
        spend_allocation.filter("event_key IS NULL"),
        ["trunc(report_date, 'month') AS month_start"],
        "'(unallocated)' AS market",
        f"{sum_money('spend')} AS ad_spend",
        f"{sum_money('-spend')} AS contribution",
    )
    return union_by_name(market_totals, unallocated).fillna(
        0, ["events", "covered_events", "seats_sold", "platform_share"]
    )


def opportunity_register(
    segments: DataFrame, settings: Settings = DEFAULTS, year: int = 2025
) -> DataFrame:
    """Estimate each market's platform share uplift from higher prices, different room sizes and fewer empty seats.

    A seat is valued at the year's mean platform share per sold seat in public classes. Opportunities overlap, so
    their gains are not additive. The gain for smaller rooms is null because rent savings are not in the data.
    """
    public_classes = segments.filter("is_public")
    in_year = f"event_year = {year}"
    room_size_flags = (
        compare_room_sizes(segments)
        .filter("comparable")
        .selectExpr(
            "market",
            f"{round_amount(f'large_avg_seats - {UNMET_DEMAND_RATIO} * small_avg_seats', 9)} >= 0 AS rooms_too_small",
            "large_avg_seats <= small_avg_seats AS rooms_too_large",
        )
    )
    empty_seats = "capacity - seats_sold"
    opportunities = {
        "pricing": (f"{in_year} AND {SOLD_OUT_EARLY}", "seats_sold"),
        "larger_rooms": (
            f"event_year >= {year} AND {SOLD_OUT_EARLY} AND rooms_too_small",
            "seats_sold",
        ),
        "underfilled": (f"{in_year} AND {UNDERFILLED}", empty_seats),
        "fourth_quarter": (f"{in_year} AND event_month >= 10", empty_seats),
        "smaller_rooms": (f"{in_year} AND rooms_too_large", empty_seats),
    }
    stack_args = ", ".join(
        f"'{name}', {condition}, {seats}"
        for name, (condition, seats) in opportunities.items()
    )
    candidates = join_skewed(public_classes, room_size_flags, "market").selectExpr(
        "market",
        f"stack({len(opportunities)}, {stack_args}) AS (opportunity, qualifies, seats)",
    )
    opportunity_totals = aggregate(
        candidates.filter("qualifies"),
        ["opportunity", "market"],
        "count(*) AS events",
        "sum(seats) AS seats",
    )
    share_per_seat = (
        public_classes.filter(in_year)
        .selectExpr(f"try_divide({total('platform_share')}, sum(seats_sold))")
        .scalar()
    )
    gain_exprs = (
        f"""CASE opportunity WHEN 'pricing' THEN {literal(settings.platform_rate)} * {price_rise} * seats
            WHEN 'larger_rooms' THEN {extra_seats} * events * seat_share WHEN 'smaller_rooms' THEN NULL
            ELSE {literal(RECOVERED_EMPTY_SEATS)} * seats * seat_share END AS gain_{scenario}"""
        for scenario, price_rise, extra_seats in zip(
            ("low", "high"), PRICE_RISE_DOLLARS, EXTRA_SEATS_PER_EVENT, strict=True
        )
    )
    return opportunity_totals.withColumn("seat_share", share_per_seat).selectExpr(
        *opportunity_totals.columns, *gain_exprs
    )
