"""Events (scheduled classes) unified across the current shop and the legacy archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount, total
from seatledger.functions.calendar import (
    era,
    get_supported_timezones,
    local_to_timestamp,
    season,
)
from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.functions.urls import url_path
from seatledger.models.places import union_unimported_archive_rows
from seatledger.operators.ranking import build_crosswalk
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging.archive import filter_posts_by_type
from seatledger.staging.shop import IS_NATIVE_ORDER, SEAT_HOLDING_STATUSES

IS_WEEKEND = "weekday(event_date) >= 5"


def event_catalog(
    shop_events: DataFrame, legacy_posts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union shop events with events that exist only as archive ticket products, and add era and capacity.

    The archive capacity takes precedence for legacy events because their seats were sold against it. The shop
    capacity takes precedence for current events.
    """
    archive_events = _build_archive_events(legacy_posts)
    enriched_shop_events = join_skewed(
        shop_events,
        archive_events.select("legacy_id", "archive_capacity", "archive_price"),
        "legacy_id",
    )
    capacity_source = first_matching_label(
        {
            "woo_products": "archive_capacity IS NOT NULL AND (era = 'legacy' OR coalesce(shop_capacity, 0) = 0)",
            "cms": "shop_capacity != 0",
        },
        "none",
    )
    return union_unimported_archive_rows(
        enriched_shop_events, archive_events, "event_source"
    ).selectExpr(
        "*",
        f"IF(event_date IS NULL AND legacy_id IS NOT NULL, 'legacy', {era('event_date', settings)}) AS era",
        f"{capacity_source} AS capacity_source",
        "IF(capacity_source = 'cms', shop_capacity, archive_capacity) AS capacity",
    )


def _build_archive_events(legacy_posts: DataFrame) -> DataFrame:
    """Return one row per event referenced by a ticket product, even if the event's post is missing."""
    products = aggregate(
        filter_posts_by_type(legacy_posts, "product").filter("event_id IS NOT NULL"),
        ["event_id AS post_id"],
        "nullif(sum(ticket_capacity), 0) AS archive_capacity",
        "max(regular_price) AS product_price",
        "min(title) AS product_title",
    )
    return products.join(
        filter_posts_by_type(legacy_posts, "event"), "post_id", "left"
    ).selectExpr(
        "concat('woo-ev-', post_id) AS event_key",
        "CAST(post_id AS STRING) AS legacy_id",
        "coalesce(title, product_title) AS title",
        "status",
        f"{url_path('url')} AS url_path",
        "to_date(event_start_date) AS event_date",
        "event_timezone AS stated_zone",
        "event_utc_start_date AS stated_start_at",
        "CAST(venue_id AS STRING) AS legacy_venue_id",
        "CAST(organizer_id AS STRING) AS legacy_instructor_id",
        "archive_capacity",
        "coalesce(product_price, event_cost) AS archive_price",
    )


def link_events(
    catalog: DataFrame, venues: DataFrame, instructors: DataFrame
) -> DataFrame:
    """Map the archive's venue and organizer IDs to unified keys."""
    linked = catalog
    for entity, dimension in (("venue", venues), ("instructor", instructors)):
        legacy_id_column = f"legacy_{entity}_id"
        crosswalk = build_crosswalk(dimension, "legacy_id", f"{entity}_key").toDF(
            legacy_id_column, "linked_key"
        )
        linked = join_skewed(linked, crosswalk, legacy_id_column).selectExpr(
            f"* EXCEPT ({legacy_id_column}, {entity}_key, linked_key)",
            f"coalesce({entity}_key, linked_key) AS {entity}_key",
        )
    return linked


def unified_events(
    catalog: DataFrame, venues: DataFrame, instructors: DataFrame
) -> DataFrame:
    """Resolve venue and instructor keys, and fall back to the venue's metro for events without one."""
    venue_metros = venues.selectExpr("venue_key", "metro_key AS venue_metro_key")
    return join_skewed(
        link_events(catalog, venues, instructors), venue_metros, "venue_key"
    ).selectExpr(
        "* EXCEPT (metro_key, venue_metro_key)",
        "coalesce(metro_key, venue_metro_key) AS metro_key",
    )


def schedule(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive each event's start and end timestamps and calendar attributes. Invalid values never raise."""
    is_supported_zone = is_in(
        "stated_zone", get_supported_timezones(events.sparkSession)
    )
    events_with_zone = events.selectExpr(
        "*",
        f"IF({is_supported_zone}, stated_zone, {literal(settings.business_zone)}) AS time_zone",
        # Only shop events have local times to fall back on.
        "IF(event_source = 'cms', event_date, NULL) AS local_date",
    )
    return events_with_zone.selectExpr(
        "event_key",
        "time_zone",
        f"coalesce(stated_start_at, {local_to_timestamp('local_date', 'start_time', 'time_zone')}) AS start_at",
        f"coalesce(stated_end_at, {local_to_timestamp('local_date', 'end_time', 'time_zone')}) AS end_at",
        "CAST(hour(from_utc_timestamp(start_at, time_zone)) AS BIGINT) AS start_hour_local",
        "date_format(event_date, 'EEEE') AS weekday",
        f"{IS_WEEKEND} AS is_weekend",
        "CAST(month(event_date) AS BIGINT) AS event_month",
        f"{season('event_date')} AS season",
    )


def prices(
    events: DataFrame, archive_orders: DataFrame, archive_lines: DataFrame
) -> DataFrame:
    """Compute each event's ``ticket_price`` and ``archive_seats`` (seats sold before the cutover).

    A null or zero shop price falls back to the average list price of archive sales, then to the archive's posted price.
    """
    paid_order_keys = archive_orders.filter("is_paid").select("order_key")
    sales = aggregate(
        join_skewed(
            archive_lines.filter("legacy_event_id IS NOT NULL"),
            paid_order_keys,
            "order_key",
            "left_semi",
        ),
        ["legacy_event_id AS legacy_id"],
        "sum(quantity) AS archive_seats",
        f"IF(count(subtotal) > 0, {total('subtotal')}, NULL) AS list_value",
    )
    price = "coalesce(nullif(shop_price, 0), try_divide(list_value, archive_seats), archive_price, shop_price)"
    return join_skewed(events, sales, "legacy_id").selectExpr(
        "event_key",
        f"{round_amount(price)} AS ticket_price",
        "coalesce(archive_seats, 0) AS archive_seats",
    )


def supply(
    events: DataFrame,
    event_prices: DataFrame,
    tickets: DataFrame,
    shop_orders: DataFrame,
) -> DataFrame:
    """Return capacity, price and seat counts per catalog event. Imported tickets count only as archive sales."""
    seat_holding_tickets = tickets.filter(is_in("status", SEAT_HOLDING_STATUSES))
    native_tickets = join_skewed(
        seat_holding_tickets,
        shop_orders.filter(IS_NATIVE_ORDER).select("order_key"),
        "order_key",
        "left_semi",
    )
    seat_counts = aggregate(native_tickets, ["event_key"], "count(*) AS shop_seats")
    joined = events.join(event_prices, "event_key").join(
        seat_counts, "event_key", "left"
    )
    return joined.selectExpr(
        "event_key",
        "capacity",
        "capacity_source",
        "ticket_price",
        "archive_seats + coalesce(shop_seats, 0) AS seats_sold",
        "IF(capacity < seats_sold, 0, capacity - seats_sold) AS seats_available",
    )
