"""Tests for shop records, venues, instructors and events, using a synthetic catalog."""

from __future__ import annotations

from datetime import datetime

import pytest

from seatledger.staging import shop
from tests.rows import (
    make_archive_line,
    make_archive_order,
    make_area,
    parse_utc,
    build,
    day,
    make_landing_df,
    collect_by_key,
    write_landing_tables,
    make_post,
    record,
    make_shop_order,
)

SHOP_RECORDS = [
    record(
        "venues",
        "v-far",
        latitude=0,
        longitude=0,
        metroKey="assigned",
        wordpressSourceId=1,
    ),
    record("venues", "v-twin", latitude="0", longitude=0.25, wordpressSourceId="1"),
    record(
        "instructors", "i-1", name="Ida", startDate="someday", wordpressSourceId="7"
    ),
    record(
        "events",
        "past",
        eventDate="2026-01-15",
        capacity=20,
        ticketPriceCents=0,
        wordpressSourceId="11",
    ),
    record(
        "events",
        "past-twin",
        capacity=20,
        wordpressSourceId="11",
        venueKey="v-twin",
        startTime="19:00:00",
    ),
    record(
        "events",
        "next",
        eventDate="2026-12-05",
        capacity=20,
        wordpressSourceId="12",
        timeZone="Moon/Base",
    ),
    record(
        "events",
        "late",
        eventDate="2027-01-15",
        startTime="19:00:00",
        endTime="01:00:00",
        timeZone="Asia/Tokyo",
    ),
    make_shop_order("own", 100),
    make_shop_order("copy", 100, source="wordpressImport"),
    *(
        record("tickets", order, orderKey=order, eventKey="past", status="Paid")
        for order in ("own", "copy", "gone")
    ),
]
POSTS = [
    make_post(1, "venue", latitude="5", longitude="5"),
    make_post(2, "venue", latitude="0", longitude="0.05"),
    make_post(3, "venue", latitude="n/a", longitude=""),
    make_post(4, "venue", latitude="0", longitude="360"),
    make_post(7, "organizer", title="Old Ida", email="ida@mail.example"),
    make_post(8, "organizer", title="Uma", city="Elm", email="uma@mail.example"),
    make_post(
        13,
        "event",
        title="Kept",
        venue_id=1,
        organizer_id=8,
        event_cost=40.0,
        event_start_date=datetime(2025, 5, 1),
    ),
    make_post(21, "product", event_id=11, ticket_capacity=6, regular_price=99.0),
    make_post(22, "product", event_id=11, ticket_capacity=10),
    make_post(23, "product", event_id=12, ticket_capacity=8, regular_price=55.0),
    make_post(24, "product", event_id=13, ticket_capacity=0),
    make_post(25, "product", event_id=14, title="Orphan B"),
    make_post(26, "product", event_id=14, title="Orphan A"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_landing_tables(
        tmp_path_factory.mktemp("catalog"),
        shop_log=SHOP_RECORDS,
        legacy_posts=POSTS,
        geo_areas=[
            make_area("wide", "metro", 0, 0.6, 50),
            make_area("tight", "metro", 0, 0, 5),
            make_area("ad", "radius", 0, 0.25, 9),
        ],
        legacy_orders=[
            make_archive_order(1, 180.0),
            make_archive_order(2, 60.0, status="failed"),
        ],
        legacy_lines=[
            make_archive_line(1, 1, 110.0, 2, 21, 120.0),
            make_archive_line(2, 1, 70.0, 1, 22, 75.0),
        ]
        + [make_archive_line(3, 2, 60.0, 1, 21, 60.0)],
    )
    table_names = (
        "unified_venues unified_instructors unified_events event_supply event_schedule"
    )
    return build(spark, data_dir, *table_names.split())


def test_keeps_latest_version_even_if_malformed_or_loaded_out_of_order(spark):
    log_rows = [
        record("orders", "a", "2026-07-02", status="Paid"),
        record("orders", "a", "2026-07-01", loaded="2026-07-09", status="Pending"),
        record("orders", "b", "2026-07-01", status="Paid"),
        {**record("orders", "b", "2026-07-01", loaded="2026-07-02"), "payload": "[]"},
    ]
    log_df = make_landing_df(spark, "shop_log", log_rows * 2)
    assert collect_by_key(
        shop.stage_entity(log_df, "orders"), "order_key", "status"
    ) == {"a": "Paid", "b": None}
    assert collect_by_key(
        shop.get_latest_records(log_df), "record_key", "versions payload"
    ) == {
        "a": (2, '{"status": "Paid"}'),
        "b": (1, "[]"),
    }


def test_venues_map_to_assigned_or_nearest_containing_metro(tables):
    assert collect_by_key(tables["unified_venues"], "venue_key", "metro_key") == {
        "v-far": "assigned",
        "v-twin": "wide",
        "woo-venue-2": "tight",
        "woo-venue-3": None,
        "woo-venue-4": None,
    }


def test_instructors_exclude_email_addresses(tables):
    instructors = tables["unified_instructors"]
    assert collect_by_key(instructors, "instructor_key", "instructor_name") == {
        "i-1": "Ida",
        "woo-org-8": "Uma",
    }
    assert "@" not in str(instructors)


def test_archive_events_are_rebuilt_from_their_products(tables):
    events = collect_by_key(
        tables["unified_events"],
        "event_key",
        "title event_date venue_key metro_key instructor_key era",
    )
    assert set(events) == {
        "past",
        "past-twin",
        "next",
        "late",
        "woo-ev-13",
        "woo-ev-14",
    }
    assert events["woo-ev-13"] == (
        "Kept",
        day("2025-05-01"),
        "v-far",
        "assigned",
        "woo-org-8",
        "legacy",
    )
    assert events["woo-ev-14"] == ("Orphan A", None, None, None, None, "legacy")
    assert events["past-twin"] == (None, None, "v-twin", "wide", None, "legacy")


def test_capacity_and_price_precedence(tables):
    supply = collect_by_key(
        tables["event_supply"],
        "event_key",
        "capacity capacity_source ticket_price seats_available",
    )
    assert supply["past"] == (16, "woo_products", 65.0, 12)
    assert supply["next"] == (20, "cms", 55.0, 20)
    assert supply["woo-ev-13"] == (None, "none", 40.0, None)


def test_schedule_handles_invalid_input(tables):
    schedule = collect_by_key(
        tables["event_schedule"],
        "event_key",
        "time_zone start_at end_at is_weekend season",
    )
    assert schedule["late"] == (
        "Asia/Tokyo",
        parse_utc("2027-01-15T10:00"),
        parse_utc("2027-01-14T16:00"),
        False,
        "winter",
    )
    assert schedule["next"] == (
        "America/New_York",
        parse_utc("2026-12-05T05:00"),
        parse_utc("2026-12-05T05:00"),
        True,
        "winter",
    )
    assert schedule["past-twin"] == ("America/New_York", None, None, None, None)
    assert schedule["woo-ev-13"] == ("America/New_York", None, None, False, "spring")
