"""Tests for abandoned checkouts, lead times, tracking gaps and ledger exceptions, using hand-computed synthetic cases."""

from __future__ import annotations

import random

import pytest

from seatledger.operators.asof import find_next_events
from seatledger.operators.relational import create_local_table
from tests.rows import (
    make_archive_line,
    make_archive_order,
    build,
    make_charge,
    day,
    make_hit,
    collect_by_key,
    write_landing_tables,
    make_post,
    record,
    make_shop_item,
    make_shop_order,
)


def test_find_next_events_matches_brute_force(spark):
    rng = random.Random(1)
    rows, events = (
        [
            (row_id, rng.choice([0, 0, 1, 2, None]), rng.choice([*range(40), None]))
            for row_id in range(300)
        ]
        for _ in range(2)
    )

    def find_later_events(key: int | None, time: int | None) -> list[tuple[int, int]]:
        return [
            (ts, event_id)
            for event_id, event_key, ts in events
            if None not in (key, time, ts) and event_key == key and ts > time
        ]

    result_df = find_next_events(
        *(
            create_local_table(spark, side, "id int, key int, at int")
            for side in (rows, events)
        )
    )
    assert collect_by_key(result_df, "id", "next_id") == {
        row_id: min(matches)[1]
        for row_id, *key_and_time in rows
        if (matches := find_later_events(*key_and_time))
    }


def test_abandoned_checkouts_classifies_each_outcome(spark, tmp_path):
    def make_checkout(key: str, updated="2026-07-01", **overrides) -> dict:
        defaults = {
            "createdAt": "2026-07-01T16:00:00Z",
            "customerHash": "ann",
            "eventKey": "e",
            "guestCount": 3,
        }
        return record("checkout_sessions", key, updated, **defaults | overrides)

    declined_fields = {"status": "Failed", "customerHash": "ann"}
    shop_log = [
        record("events", "e", eventDate="2026-08-01", ticketPriceCents=6500),
        make_checkout("PAID", status="Abandoned", holdExpiresAt="2026-12-01T00:00:00Z"),
        make_shop_order(
            "same instant", 5000, checkoutSessionKey="Paid", customerHash="ann"
        ),
        make_shop_order(
            "retry",
            5000,
            checkoutSessionKey="paid",
            status="Failed",
            updated="2026-07-09",
        ),
        make_checkout("held", holdExpiresAt="2026-11-10T12:00:01Z"),
        make_checkout("LEFT", "2026-06-30", guestCount=9),
        make_checkout("left", holdExpiresAt="2026-11-10T12:00:00Z"),
        make_shop_order(
            "declined",
            4200,
            "2026-07-03T00:00:00Z",
            checkoutSessionKey="bare",
            **declined_fields,
        ),
        *(
            make_shop_order(key, 100, "2026-07-02T00:00:00Z", customerHash="ann")
            for key in ("back 2", "back 1")
        ),
    ]
    rows = build(
        spark, write_landing_tables(tmp_path, shop_log=shop_log), "abandoned_checkouts"
    )["abandoned_checkouts"]
    assert collect_by_key(
        rows, "checkout_session_key", "outcome order_key lost_value next_order_key"
    ) == {
        "paid": ("paid", "same instant", None, None),
        "held": ("open", None, None, None),
        "left": ("no_order", None, 195, "back 1"),
        "bare": ("unpaid_order", "declined", 42, None),
    }


def test_lead_times_are_seat_weighted_and_exclude_classes_still_on_sale(
    spark, tmp_path
):
    sales = [
        ("07-01", "past", 1),
        ("07-08", "past", 2),
        ("07-20", "past", 1),
        ("07-01", "today", 9),
    ]
    event_dates = {"past": "2026-07-15", "today": "2026-11-10"}
    shop_log = [
        record("events", key, eventDate=event_date, category="")
        for key, event_date in event_dates.items()
    ]
    for key, (sold_on, event_key, seats) in zip("abcd", sales):
        shop_log.append(make_shop_order(key, 100, f"2026-{sold_on}T16:00:00Z"))
        shop_log.append(
            make_shop_item(key, key, 100, eventKey=event_key, quantity=seats)
        )
    rows = build(
        spark, write_landing_tables(tmp_path, shop_log=shop_log), "booking_lead_times"
    )["booking_lead_times"]
    metric_columns = "events seats mean_lead_days p25_days p50_days p75_days early_7_share early_14_share"
    groups = [
        ("metro_key", None),
        ("venue_key", None),
        ("category", None),
        ("weekday", "Wednesday"),
    ]
    assert collect_by_key(
        rows, "dimension group_value", metric_columns
    ) == dict.fromkeys(groups, (1, 4, 7, 0, 7, 7, 0.75, 0.25))


def test_tracking_gaps_attribute_hits_to_order_date(spark, tmp_path):
    def make_purchase_hit(
        session_id: int,
        timestamp: str,
        transaction_id: str,
        revenue: float,
        **parameters,
    ) -> dict:
        ecommerce = {
            "ecommerce": {"transaction_id": transaction_id, "purchase_revenue": revenue}
        }
        return make_hit(
            f"visitor {session_id}",
            session_id,
            timestamp,
            "purchase",
            columns=ecommerce,
            **parameters,
        )

    orders = [
        make_archive_order(1, 50),
        make_archive_order(2, 70),
        make_archive_order(3, 20),
        make_archive_order(4, 5, "2024-03-01T16:00"),
    ]
    hits = [
        make_purchase_hit(1, "2025-03-01T16:00", "1", 50),
        make_purchase_hit(2, "2025-03-02T09:00", " 1 ", 50),
        make_purchase_hit(3, "2025-03-01T16:00", "2", 69, source="pay.example"),
        make_purchase_hit(4, "2025-03-02T09:00", "4", 5),
        make_purchase_hit(5, "2025-03-02T09:00", "(not set)", 8),
        make_purchase_hit(6, "2025-03-02T09:00", "99", 1),
    ]
    tables = build(
        spark,
        write_landing_tables(tmp_path, legacy_orders=orders, web_hits=hits),
        "purchase_tracking_gaps",
    )
    assert sorted(tables["purchase_tracking_gaps"]) == [
        (day("2025-03-01"), 3, 2, 1, 1, 1, pytest.approx(2 / 3), 140, 20, 169, 0, 0),
        (day("2025-03-02"), 0, 0, 0, 0, 0, None, 0, 0, 0, 2, 9),
    ]


def test_ledger_exceptions_reports_each_finding_type(spark, tmp_path):
    def make_payer_fields(name: str) -> dict:
        return {"receipt_email": f"{name}@mail.example"}

    data_dir = write_landing_tables(
        tmp_path,
        legacy_posts=[
            make_post(1, "product", event_id=50),
            make_post(2, "product", title="Gift Card"),
        ],
        legacy_orders=[
            make_archive_order(1, 100),
            make_archive_order(2, 25),
            make_archive_order(3, 0),
            make_archive_order(4, 0, parent_id=404, customer_id=7),
            make_archive_order(5, 10),
        ],
        legacy_lines=[
            make_archive_line(1, 1, 100, quantity=2),
            make_archive_line(2, 2, 25, product_id=2),
            make_archive_line(3, 3, 40),
            make_archive_line(4, 4, 30),
        ],
        payment_objects=[
            make_charge("one", 10000, 500, {"order_id": "1"}),
            make_charge(
                "five", 1000, 0, {"order_id": "5"}, make_payer_fields("regular")
            ),
            make_charge("tip", 700, 0, extra=make_payer_fields("regular")),
            make_charge("stranger", 900, 0, extra=make_payer_fields("stranger")),
        ],
    )
    rows = build(spark, data_dir, "ledger_exceptions")["ledger_exceptions"]
    assert collect_by_key(rows, "finding record_key", "detail seats amount") == {
        ("unresolved_customer", "woo-1"): ("charged", None, 100),
        ("unresolved_customer", "woo-2"): ("no_charge", None, 25),
        ("unresolved_customer", "woo-3"): ("free", None, 0),
        ("unpaid_seats", "woo-3"): ("no_parent", 1, 40),
        ("unpaid_seats", "woo-4"): ("rootless_transfer", 1, 30),
        ("gift_card_sale", "woo-2"): (None, None, 25),
        ("charge_without_order", "txn_tip"): ("known_customer", None, 7),
        ("charge_without_order", "txn_stranger"): ("unknown_customer", None, 9),
        # 40% of (95 + 40 + 30), where 95 is the line of 100 net of its fee of 5.
        ("undated_event", "woo-ev-50"): (None, 4, 66),
    }
