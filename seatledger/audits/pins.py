"""Regression checks that compare model output with manually calculated expected values ("pins").

Each pin defines a ``scope``, a ``subject``, a ``measure``, an ``expected`` value and an absolute ``tolerance``.
The scope determines what the subject selects:

- ``order``: bookings for that order key; ``root``: bookings transferred from that order. Both can be
  filtered by ``event_key`` or ``booking_kind``.
- ``event``: bookings for the event with that archive ID; ``moved_in``: only those transferred into the event.
- ``pace``: lead times of the first sale and the sellout for the event with that archive ID.
- ``period``: paid orders in that era from ``date_from`` to ``date_to``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.functions.amounts import within_tolerance, sum_money, round_amount
from seatledger.functions.sql import first_matching_label, is_in
from seatledger.operators.ranking import build_crosswalk
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.sources.landed import SCHEMAS

BOOKING_MEASURES = (
    "net_seats",
    "realized_revenue",
    "refunded_amount",
    "processing_fee",
    "net_distributable",
    "platform_share",
    "instructor_share",
)
MEASURES = {
    **dict.fromkeys(("order", "root", "event", "moved_in"), BOOKING_MEASURES),
    "pace": ("first_sale_days_before", "days_before_at_sellout", "sold_out"),
    "period": ("orders", "ticket_revenue"),
}


def read_pins(spark: SparkSession, path: str) -> DataFrame:
    """Read pins from a CSV file with a header, failing on malformed rows so that no check is silently skipped."""
    return spark.read.csv(
        path,
        schema=SCHEMAS["pinned_values"],
        header=True,
        mode="FAILFAST",
        enforceSchema=False,
    )


def compare_pins(
    pins: DataFrame,
    orders: DataFrame,
    bookings: DataFrame,
    events: DataFrame,
    pace: DataFrame,
) -> DataFrame:
    """Return each pin with its ``actual`` value, ``difference`` from the expected value, ``verdict`` and ``passed``.

    The verdict is 'ok', 'outside_tolerance', 'missing' (no matching data) or 'unknown_measure'.
    A null ``expected`` asserts that the actual value is null, e.g. for a milestone that was never reached. A period
    with no orders passes with the verdict 'no_orders', because that shop's data may not be loaded yet.
    """
    is_known_measure = " OR ".join(
        f"scope = '{scope}' AND {is_in('measure', names)}"
        for scope, names in MEASURES.items()
    )
    valid_pins = pins.filter(is_known_measure)
    actuals = union_by_name(
        _compute_order_actuals(
            valid_pins.filter("scope IN ('order', 'root')"), bookings
        ),
        _compute_event_actuals(
            valid_pins.filter("scope IN ('event', 'moved_in', 'pace')"),
            bookings,
            events,
            pace,
        ),
        _compute_period_actuals(valid_pins.filter("scope = 'period'"), orders),
    )
    verdict_conditions = {
        "unknown_measure": f"({is_known_measure}) IS NOT TRUE",
        "no_orders": "found IS NULL AND scope = 'period' AND subject IN ('legacy', 'current')",
        "missing": "found IS NULL",
        "ok": f"expected <=> actual OR {within_tolerance('actual', 'expected', 'tolerance')}",
    }
    return pins.join(
        actuals.selectExpr("*", "true AS found"), "pin_id", "left"
    ).selectExpr(
        "* EXCEPT (found)",
        f"{round_amount('actual - expected')} AS difference",
        f"{first_matching_label(verdict_conditions, 'outside_tolerance')} AS verdict",
        "verdict IN ('ok', 'no_orders') AS passed",
    )


def _select_pinned_measure(*measures: str) -> str:
    """Build a CASE expression that selects the column named by the pin's ``measure``."""
    return (
        "CASE measure "
        + " ".join(f"WHEN '{name}' THEN double({name})" for name in measures)
        + " END"
    )


def _compute_order_actuals(pins: DataFrame, bookings: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'order', order_key, 'root', transfer_root_order_key) AS (scope, subject)"
    lines = bookings.selectExpr(
        unpivot_expr, "event_key AS booked", "booking_kind AS kind", *BOOKING_MEASURES
    )
    matches_filters = "(event_key IS NULL OR event_key = booked) AND (booking_kind IS NULL OR booking_kind = kind)"
    matched_lines = lines.join(pins, ["scope", "subject"]).filter(matches_filters)
    return aggregate(
        matched_lines,
        ["pin_id"],
        f"{sum_money(_select_pinned_measure(*BOOKING_MEASURES))} AS actual",
    )


def _compute_event_actuals(
    pins: DataFrame, bookings: DataFrame, events: DataFrame, pace: DataFrame
) -> DataFrame:
    """Compute actuals for event pins, matching on archive ID because the event key can change on import."""
    scope_expr = "explode(IF(booking_kind = 'transfer_in', array('event', 'moved_in'), array('event'))) AS summed"
    sum_exprs = (f"{sum_money(name)} AS {name}" for name in BOOKING_MEASURES)
    sales = aggregate(
        bookings.selectExpr("*", scope_expr), ["event_key", "summed"], *sum_exprs
    )
    crosswalk = build_crosswalk(events, "legacy_id", "event_key").toDF(
        "subject", "event_key"
    )
    event_details = crosswalk.join(
        events.select("event_key", "capacity"), "event_key"
    ).join(pace, "event_key")
    pin_keys = pins.selectExpr(
        "pin_id", "subject", "measure", "IF(scope = 'pace', 'event', scope) AS summed"
    )
    joined = join_skewed(
        join_skewed(pin_keys, event_details, "subject", "inner"),
        sales,
        ["event_key", "summed"],
    )
    zero_filled = joined.fillna(0, list(BOOKING_MEASURES))
    metrics = zero_filled.selectExpr(
        "*", "(capacity > 0 AND net_seats >= capacity) IS TRUE AS sold_out"
    )
    return metrics.selectExpr(
        "pin_id",
        f"{_select_pinned_measure(*BOOKING_MEASURES, *MEASURES['pace'])} AS actual",
    )


def _compute_period_actuals(pins: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute actuals for period pins. Pre-aggregating orders by era and day limits the join to one row per pin and day."""
    ticket_revenue = sum_money("gross_revenue", "order_type = 'ticket'")
    daily_totals = aggregate(
        orders,
        ["era AS subject", "business_date"],
        "count(*) AS orders",
        f"{ticket_revenue} AS ticket_revenue",
    )
    matched_days = pins.join(daily_totals, "subject").filter(
        "business_date BETWEEN date_from AND date_to"
    )
    return aggregate(
        matched_days,
        ["pin_id"],
        f"{sum_money(_select_pinned_measure(*MEASURES['period']))} AS actual",
    )
