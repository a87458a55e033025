"""Event demand metrics: booking curves, financial outcomes and peer benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount, round_columns, tally, total
from seatledger.functions.calendar import days_between
from seatledger.functions.sql import (
    first_matching_label,
    is_in,
    literal,
    coalesce_to_zero,
)
from seatledger.models.economics import NET_OF_RETURNS
from seatledger.models.events import IS_WEEKEND
from seatledger.operators.medians import trailing_medians
from seatledger.operators.relational import aggregate, join_skewed, pick, union_by_name
from seatledger.settings import DEFAULTS, Settings

# Events with these statuses were never offered, so they provide no demand signal.
NOT_HELD_STATUSES = (
    "trash",
    "pending",
    "private",
    "draft",
    "auto-draft",
    "cancelled",
    "canceled",
)

_MILESTONES = {
    "first_sale_days_before": "cumulative_seats > 0",
    "days_before_at_25pct": "pct_sold >= 0.25",
    "days_before_at_50pct": "pct_sold >= 0.5",
    "days_before_at_75pct": "pct_sold >= 0.75",
    "days_before_at_sellout": "pct_sold >= 1",
}
# Lower bound of each band, in descending order.
_UTILISATION_BANDS = {"95-100": 0.95, "80-95": 0.80, "60-80": 0.60, "40-60": 0.40}
_BENCHMARKS = {
    "utilisation": "utilisation",
    "pace": "CAST(days_before_at_50pct AS DOUBLE)",
    "share": "share_per_available_seat",
    "contribution": "contribution_per_available_seat",
}


def booking_curve(
    events: DataFrame,
    bookings: DataFrame,
    allocation: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a daily booking curve with running totals for each dated event.

    The curve starts at the first activity or ``settings.curve_days`` before the event, whichever is earlier.
    Running totals are computed over active days only, with at most one row per event and day. Gaps are
    forward-filled afterwards, so inactive days are never shuffled. Without an ad spend ``allocation``, the curve
    contains sales only.
    """
    dated_events = pick(
        events.filter("event_date IS NOT NULL"), "event_key event_date capacity"
    )
    net_expr = f"{NET_OF_RETURNS} AS net"
    activity = [
        dated_events.selectExpr(
            "event_key", f"event_date - {settings.curve_days} AS day", "0D AS spend"
        ),
        bookings.selectExpr(
            "event_key", "sale_date AS day", "net_seats", net_expr, "platform_share"
        ),
    ]
    if allocation is not None:
        activity.append(
            allocation.selectExpr("event_key", "report_date AS day", "spend")
        )
    active_days = aggregate(
        union_by_name(*activity),
        ["event_key", "day"],
        f"{tally('net_seats')} AS seats",
        *(f"{total(amount)} AS {amount}" for amount in ("net", "platform_share")),
        # Each group has at most two spend allocations per platform, which are left unrounded.
        "coalesce(sum(spend), 0) AS spend",
    )
    event_window = "OVER (PARTITION BY event_key ORDER BY day)"
    intervals = active_days.join(dated_events, "event_key").selectExpr(
        "*",
        f"sum(seats) {event_window} AS cumulative_seats",
        f"sum(net) {event_window} AS net_so_far",
        f"sum(platform_share) {event_window} AS share_so_far",
        f"sum(spend) {event_window} AS cumulative_ad_spend",
        f"coalesce(lead(day) {event_window} - 1, event_date) AS last_day",
    )
    curve = intervals.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, day))) AS days_since"
    ).selectExpr(
        "event_key",
        "day + days_since AS snapshot_date",
        f"{days_between('snapshot_date', 'event_date')} AS days_until_event",
        "IF(days_since = 0, seats, 0) AS seats_sold",
        "IF(days_since = 0, spend, 0) AS ad_spend",
        "cumulative_seats",
        f"{round_amount('net_so_far')} AS cumulative_net_revenue",
        f"{round_amount('share_so_far')} AS cumulative_platform_share",
        "cumulative_ad_spend",
        "IF(capacity > 0, greatest(capacity - cumulative_seats, 0), NULL) AS remaining_capacity",
        "IF(capacity > 0, least(try_divide(cumulative_seats, capacity), 1), NULL) AS pct_sold",
        "trunc(snapshot_date, 'month') AS snapshot_month",
    )
    if allocation is None:
        return curve.selectExpr("*", "false AS has_spend_data")
    # Safe to broadcast: one row per calendar day regardless of data volume.
    spend_days = (
        allocation.selectExpr("report_date AS snapshot_date", "true AS reported")
        .distinct()
        .hint("broadcast")
    )
    flagged = curve.join(spend_days, "snapshot_date", "left")
    return flagged.selectExpr(*curve.columns, "reported IS NOT NULL AS has_spend_data")


def pace_milestones(events: DataFrame, curve: DataFrame) -> DataFrame:
    """Return each event's lead time in days at its first sale and each 25% of capacity, or null if not reached."""
    return events.select("event_key").join(
        aggregate(curve, ["event_key"], *_milestone_aggregates()), "event_key", "left"
    )


def _milestone_aggregates() -> list[str]:
    return [
        f"max(IF({condition}, days_until_event, NULL)) AS {name}"
        for name, condition in _MILESTONES.items()
    ]


def event_outcomes(
    events: DataFrame,
    bookings: DataFrame,
    curve: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each event's attributes, sales, revenue, booking pace and contribution after ad spend.

    Spend and contribution are null rather than zero for events sold before spend tracking began.
    The materials estimate is not deducted, because instructors pay for materials from their own share.
    """
    amount_columns = (
        "realized_revenue",
        "net_distributable",
        "platform_share",
        "instructor_share",
    )
    actual_fees = total("processing_fee", "fee_source = 'actual'")
    sales = aggregate(
        bookings,
        ["event_key"],
        "sum(net_seats) AS seats_sold",
        "count_if(seats > 0) AS bookings",
        "count(DISTINCT IF(seats > 0, customer_hash, NULL)) AS customers",
        *(f"{total(amount)} AS {amount}" for amount in amount_columns),
        f"try_divide({actual_fees}, {total('processing_fee')}) AS fee_actual_share",
    )
    ad_spend_expr = f"IF(bool_or(has_spend_data), {total('ad_spend', 'ad_spend != 0')}, NULL) AS ad_spend"
    curve_metrics = aggregate(
        curve, ["event_key"], ad_spend_expr, *_milestone_aggregates()
    )
    attributes = pick(
        events,
        "event_key title status category era event_date venue_key metro_key instructor_key capacity capacity_source",
    )
    joined = attributes.join(sales, "event_key", "left").join(
        curve_metrics, "event_key", "left"
    )
    outcomes = joined.fillna(
        0, ["seats_sold", "bookings", "customers", *amount_columns]
    ).selectExpr(
        "*",
        "IF(capacity > 0, capacity, NULL) AS offered",
        "seats_sold / offered AS utilisation",
        "platform_share - ad_spend AS contribution",
    )

    metric_columns = (
        *amount_columns,
        "fee_actual_share",
        "utilisation",
        "ad_spend",
        "contribution",
    )
    derived_metrics = {
        "materials_estimate": f"seats_sold * {literal(settings.materials_per_seat)}",
        "share_per_available_seat": "platform_share / offered",
        "contribution_per_available_seat": "contribution / offered",
        "share_per_sold_seat": "try_divide(platform_share, seats_sold)",
        "contribution_per_sold_seat": "try_divide(contribution, seats_sold)",
    }
    band_conditions = {
        band: f"utilisation >= {literal(bound)}"
        for band, bound in _UTILISATION_BANDS.items()
    }
    return outcomes.selectExpr(
        f"* EXCEPT (offered, {', '.join(metric_columns)})",
        f"{first_matching_label({**band_conditions, '<40': 'utilisation IS NOT NULL'})} AS utilisation_band",
        "(seats_sold >= offered) IS TRUE AS sold_out",
        *round_columns(*metric_columns),
        *(f"{round_amount(expr)} AS {name}" for name, expr in derived_metrics.items()),
    )


def with_schedule(
    outcomes: DataFrame, schedule: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add calendar attributes and ticket price to event outcomes as reporting dimensions."""
    return outcomes.join(schedule, "event_key").join(
        prices.select("event_key", "ticket_price"), "event_key"
    )


def peer_benchmarks(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Add peer medians over the preceding ``settings.peer_window_days`` and each event's difference from them.

    Peers are past events with the same metro, category and weekend flag. Each median is null unless its own
    metric has at least ``settings.min_peers`` values.
    """
    peer_keys = ["metro_key", "peer_category", "peer_weekend"]
    events = outcomes.selectExpr(
        "*",
        "coalesce(category, '') AS peer_category",
        f"{IS_WEEKEND} AS peer_weekend",
        "event_date AS day",
    )
    comparable_events = events.dropna(subset=["metro_key", "day"])
    completed_events = comparable_events.filter(
        f"day < {literal(settings.today)} AND {is_in('lower(status)', NOT_HELD_STATUSES)} IS NOT TRUE"
    )
    # The constant "peer" measure is never null, so its sample size is the peer count.
    measure_entries = ", ".join(
        f"'{name}', {expr}" for name, expr in {"peer": "0D", **_BENCHMARKS}.items()
    )
    peer_values = completed_events.selectExpr(
        *peer_keys, "day", f"explode(map({measure_entries})) AS (measure, value)"
    )
    query_points = comparable_events.selectExpr(
        *peer_keys, "day", f"explode(map_keys(map({measure_entries}))) AS measure"
    )
    benchmarks = aggregate(
        trailing_medians(
            peer_values,
            query_points,
            [*peer_keys, "measure"],
            settings.peer_window_days,
        ),
        [*peer_keys, "day"],
        "max(IF(measure = 'peer', size, 0)) AS peer_count",
        *(
            f"max(IF(measure = '{name}', size, 0)) AS {name}_peers"
            for name in _BENCHMARKS
        ),
        *(
            f"max(IF(measure = '{name}' AND size >= {settings.min_peers}, median, NULL)) AS median_{name}"
            for name in _BENCHMARKS
        ),
    )
    return join_skewed(events, benchmarks, [*peer_keys, "day"]).selectExpr(
        *outcomes.columns,
        *coalesce_to_zero("peer_count", *(f"{name}_peers" for name in _BENCHMARKS)),
        *(f"median_{name}" for name in _BENCHMARKS),
        *(
            f"{expr} - median_{name} AS {name}_vs_peers"
            for name, expr in _BENCHMARKS.items()
        ),
    )
