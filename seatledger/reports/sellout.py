"""Analysis of class sell-through, sell-out lead times and unsold capacity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from seatledger.functions.amounts import total
from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.functions.text import matches
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.settings import DEFAULTS, Settings

# Title keyword patterns for each class type, in order of precedence.
CLASS_KEYWORDS = {
    "Virtual": "virtual|online|zoom",
    "Brush lettering": "brush",
    "Themed / seasonal": (
        "holiday|christmas|ornament|gift tag|valentine|galentine|halloween|spooky|pumpkin|easter|patrick|mother"
        "|father|thanksgiving|hanukkah|new year|wedding|place card|envelope"
    ),
    "Private / corporate": "private|corporate|team",
    "Kids / family": "kid|child|teen|family",
    "Modern calligraphy": "calligraphy|letter|script",
}
PUBLIC_CLASS_TYPES = (
    "Modern calligraphy",
    "Themed / seasonal",
    "Brush lettering",
    "Kids / family",
)

# Maps each band label to its exclusive upper bound.
_PRICE_BANDS = {"<$60": 60, "$60-64": 65, "$65-69": 70, "$70-74": 75, "$75-84": 85}
_CAPACITY_BANDS = {"<=12": 13, "13-16": 17, "17-20": 21, "21-30": 31}
_LEAD_TIME_BANDS = {"0": 1, "1-3": 4, "4-7": 8, "8-14": 15, "15-30": 31}

MARKET = "concat(coalesce(city, '?'), ', ', coalesce(state, '?'))"
SOLD_OUT_EARLY = "sold_out AND days_before_at_sellout >= 7"
UNDERFILLED = "seats_sold < capacity * 0.4"

_RECENT_PUBLIC = "is_public AND event_year >= 2024"
_RECENT_SOLD = "is_sold AND event_year >= 2024"


@dataclass(frozen=True)
class Breakdown:
    """A report breakdown: the grouping column, the event filter and the minimum event count for a reportable group."""

    dimension: str
    population: str
    min_events: int = 1


STUDY_BREAKDOWNS = (
    Breakdown("event_year", "is_public"),
    Breakdown("event_month", "is_public AND event_year BETWEEN 2024 AND 2025"),
    Breakdown("capacity_band", _RECENT_PUBLIC),
    # Control for class type and room size so that neither confounds the price comparison.
    Breakdown(
        "price_band",
        f"{_RECENT_PUBLIC} AND class_type = 'Modern calligraphy' AND capacity BETWEEN 16 AND 20",
        30,
    ),
    Breakdown("market", "is_public AND event_year >= 2025", 20),
    Breakdown("instructor_key", "is_public AND event_year >= 2025", 25),
    Breakdown("class_type", _RECENT_SOLD),
    Breakdown("weekday", _RECENT_SOLD),
    Breakdown("start_hour_local", _RECENT_SOLD, 40),
)


def _band_expr(column: str, bands: dict[str, int], default_label: str) -> str:
    return first_matching_label(
        {label: f"{column} < {upper_bound}" for label, upper_bound in bands.items()},
        default_label,
    )


def with_class_bands(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each event's ticket price, class type, price band and capacity band."""
    class_type_rules = {
        name: matches("lower(title)", pattern)
        for name, pattern in CLASS_KEYWORDS.items()
    }
    return events.join(
        prices.select("event_key", "ticket_price"), "event_key"
    ).selectExpr(
        "*",
        f"{first_matching_label(class_type_rules, 'Other')} AS class_type",
        f"{_band_expr('ticket_price', _PRICE_BANDS, '$85+')} AS price_band",
        f"{_band_expr('capacity', _CAPACITY_BANDS, '31+')} AS capacity_band",
    )


def event_segments(
    events: DataFrame,
    prices: DataFrame,
    schedule: DataFrame,
    venues: DataFrame,
    booking_curve: DataFrame,
    settings: Settings = DEFAULTS,
    start_date: date = date(2022, 1, 1),
) -> DataFrame:
    """Return published legacy events with positive capacity, enriched with market, segment and sales outcome.

    ``is_public`` flags standard ticketed classes, excluding private, virtual and unusually priced ones.
    """
    date_filter = f"event_date >= {literal(start_date)} AND event_date < {literal(settings.cutover)}"
    published = with_class_bands(
        events.filter(f"status = 'publish' AND capacity > 0 AND {date_filter}"), prices
    )
    outcomes = aggregate(
        booking_curve,
        ["event_key"],
        "sum(seats_sold) AS seats_sold",
        "min_by(cumulative_platform_share, days_until_event) AS platform_share",
        "max(IF(pct_sold >= 1, days_until_event, NULL)) AS days_before_at_sellout",
    )
    enriched = published.join(schedule, "event_key").join(outcomes, "event_key")
    is_standard = f"{is_in('class_type', PUBLIC_CLASS_TYPES)} AND ticket_price BETWEEN 55 AND 84 AND capacity >= 8"
    return join_skewed(
        enriched, venues.select("venue_key", "city", "state"), "venue_key"
    ).selectExpr(
        "event_key",
        "CAST(year(event_date) AS BIGINT) AS event_year",
        "event_month",
        "weekday",
        "start_hour_local",
        "venue_key",
        "instructor_key",
        f"{MARKET} AS market",
        "capacity",
        "ticket_price",
        "class_type",
        "price_band",
        "capacity_band",
        "seats_sold",
        "seats_sold >= capacity AS sold_out",
        "platform_share",
        "days_before_at_sellout",
        "seats_sold > 0 AS is_sold",
        f"(is_sold AND {is_standard} AND city IS NOT NULL) IS TRUE AS is_public",
    )


def compute_sell_through(
    segments: DataFrame, breakdowns: tuple[Breakdown, ...] = STUDY_BREAKDOWNS
) -> DataFrame:
    """Compute fill rate, sell-out rates, empty seats and earnings for every breakdown group in a single pass."""
    stack_args = ", ".join(
        f"{spec.population}, '{spec.dimension}', CAST({spec.dimension} AS STRING), {spec.min_events}"
        for spec in breakdowns
    )
    stacked = segments.selectExpr(
        "*",
        f"stack({len(breakdowns)}, {stack_args}) AS (belongs, dimension, group_value, needs)",
    )
    share_conditions = {
        "sold_out_share": "sold_out",
        "early_7_share": SOLD_OUT_EARLY,
        "early_14_share": "sold_out AND days_before_at_sellout >= 14",
        "under_40_share": UNDERFILLED,
    }
    return aggregate(
        stacked.filter("belongs"),
        ["dimension", "group_value"],
        "count(*) AS events",
        "count(*) >= max(needs) AS reportable",
        "count(DISTINCT market) AS markets",
        "sum(capacity) AS seats_offered",
        "sum(seats_sold) AS seats_sold",
        "sum(seats_sold) / sum(capacity) AS fill",
        "sum(capacity) - sum(seats_sold) AS empty_seats",
        *(
            f"count_if({condition}) / count(*) AS {name}"
            for name, condition in share_conditions.items()
        ),
        f"try_divide({total('ticket_price')}, count(ticket_price)) AS avg_price",
        "sum(capacity) / count(*) AS avg_capacity",
        f"{total('platform_share')} / sum(capacity) AS share_per_seat",
        f"{total('platform_share')} / count(*) AS share_per_event",
    )


def compute_sellout_lead_time(segments: DataFrame) -> DataFrame:
    """Count recent sold-out public classes, bucketed by the days between sell-out and the event."""
    sold_out = segments.filter(f"{_RECENT_PUBLIC} AND sold_out")
    bucket_expr = _band_expr("days_before_at_sellout", _LEAD_TIME_BANDS, "31+")
    bucket_counts = aggregate(
        sold_out, [f"{bucket_expr} AS bucket"], "count(*) AS events"
    )
    # The unpartitioned window is safe because it covers only the six bucket rows.
    return bucket_counts.selectExpr("*", "events / sum(events) OVER () AS share")


def compare_room_sizes(
    segments: DataFrame, small_max: int = 14, large_min: int = 18, min_events: int = 10
) -> DataFrame:
    """Compare small and large rooms within each market. Higher sales in large rooms indicate unmet demand."""
    agg_exprs = []
    for size, condition in (
        ("small", f"capacity <= {small_max}"),
        ("large", f"capacity >= {large_min}"),
    ):
        agg_exprs += [
            f"count_if({condition}) AS {size}_events",
            f"avg(IF({condition}, seats_sold, NULL)) AS {size}_avg_seats",
            f"avg(IF({condition}, CAST(sold_out AS INT), NULL)) AS {size}_sold_out_share",
        ]
    market_metrics = aggregate(segments.filter(_RECENT_PUBLIC), ["market"], *agg_exprs)
    return market_metrics.selectExpr(
        "*", f"least(small_events, large_events) >= {min_events} AS comparable"
    )


def compute_pace_quartiles(
    booking_curve: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    """Compute approximate fill rate quartiles for past events, by metro and days until the event."""
    past_events = events.filter(
        f"event_date < {literal(settings.today)} AND metro_key IS NOT NULL"
    )
    curve_points = booking_curve.filter(
        f"pct_sold IS NOT NULL AND days_until_event <= {settings.curve_days}"
    )
    quartiles = "percentile_approx(pct_sold, array(0.25, 0.5, 0.75), 2000)"
    return aggregate(
        curve_points.join(past_events.select("event_key", "metro_key"), "event_key"),
        ["metro_key", "days_until_event"],
        "count(*) AS events",
        *(
            f"{quartiles}[{index}] AS {name}"
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
    )
