"""Booking lead times: the number of days between a booking and its event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import tally
from seatledger.functions.sql import literal
from seatledger.operators.relational import aggregate
from seatledger.settings import Settings

DIMENSIONS = {
    "metro_key": "metro_key",
    "venue_key": "venue_key",
    "category": "nullif(category, '')",
    "weekday": "date_format(event_date, 'EEEE')",
}
GRAIN = ("era", "dimension", "group_value")


def booking_lead_times(
    bookings: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    """Compute seat-weighted mean lead days, exact quartiles and early-booking shares by era and dimension value.

    Only past events are included, since the others are still on sale. Sales recorded after the event have a lead time
    of 0. Seats are pre-aggregated by lead time before sorting, so each window partition is bounded by the number of
    distinct lead days regardless of booking volume.
    """
    past_bookings = bookings.filter(
        f"net_seats > 0 AND days_before_event IS NOT NULL AND event_date < {literal(settings.today)}"
    )
    seats_by_lead_time = aggregate(
        past_bookings,
        ["era", "event_key", "greatest(days_before_event, 0) AS days"],
        "sum(net_seats) AS seats",
    )
    # Flag one row per event and era to avoid double-counting events.
    event_count_flag = (
        "int(days = min(days) OVER (PARTITION BY event_key, era)) AS events"
    )
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in DIMENSIONS.items())
    event_dimensions = events.selectExpr(
        "event_key",
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, group_value)",
    )
    histogram = aggregate(
        seats_by_lead_time.selectExpr("*", event_count_flag).join(
            event_dimensions, "event_key"
        ),
        [*GRAIN, "days"],
        "sum(events) AS events",
        "sum(seats) AS seats",
    )
    partition_clause = f"PARTITION BY {', '.join(GRAIN)}"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(seats) OVER ({partition_clause} ORDER BY days) AS up_to",
        f"sum(seats) OVER ({partition_clause}) AS all_seats",
    )
    return aggregate(
        cumulative_counts,
        GRAIN,
        "sum(events) AS events",
        "sum(seats) AS seats",
        "sum(seats * days) / sum(seats) AS mean_lead_days",
        *(
            f"min(IF(100 * up_to >= {percentile} * all_seats, days, NULL)) AS p{percentile}_days"
            for percentile in (25, 50, 75)
        ),
        *(
            f"{tally('seats', f'days >= {days}')} / sum(seats) AS early_{days}_share"
            for days in (7, 14)
        ),
    )
