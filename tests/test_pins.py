"""Tests for hand-calculated pinned values on synthetic orders: refunds, transfers, discounts, revenue shares, booking pace and period totals."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from seatledger.settings import DEFAULTS
from tests.rows import (
    make_archive_line,
    make_archive_order,
    build,
    make_charge,
    day,
    collect_by_key,
    write_landing_tables,
    make_post,
    make_refund,
    make_shop_item,
    make_shop_order,
)

MARCH_DATE_RANGE = {"date_from": day("2025-03-01"), "date_to": day("2025-03-04")}
PASSING_PINS = [
    ("order", "woo-1", "net_seats", 0, {}),
    ("order", "woo-1", "refunded_amount", 50, {}),
    ("order", "woo-1", "net_distributable", -2, {}),
    ("order", "woo-2", "realized_revenue", 60, {"booking_kind": "purchase"}),
    (
        "root",
        "woo-2",
        "processing_fee",
        2,
        {"booking_kind": "transfer_in", "event_key": "woo-ev-20"},
    ),
    ("root", "woo-2", "platform_share", 23.2, {}),
    ("order", "new", "realized_revenue", 56, {"event_key": "a"}),
    ("order", "new", "platform_share", 30.8, {}),
    ("order", "new", "instructor_share", 46.2, {}),
    ("event", "10", "net_seats", 1, {}),
    ("moved_in", "10", "net_seats", 0, {}),
    ("moved_in", "20", "realized_revenue", 60, {}),
    ("pace", "10", "first_sale_days_before", 19, {}),
    ("pace", "10", "days_before_at_sellout", None, {}),
    ("pace", "20", "days_before_at_sellout", 15, {}),
    ("pace", "20", "sold_out", 1, {}),
    ("period", "legacy", "orders", 2, MARCH_DATE_RANGE),
    ("period", "legacy", "ticket_revenue", 170, MARCH_DATE_RANGE),
]
OTHER_PINS = {
    "outside_tolerance": ("order", "woo-1", "refunded_amount", 50.01, {}),
    "missing": ("order", "woo-2", "net_seats", 1, {"booking_kind": "transfer_in"}),
    "unknown_measure": ("pace", "10", "net_seats", 1, {}),
    "no_orders": ("period", "current", "orders", 5, MARCH_DATE_RANGE),
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    pins = [
        {
            "pin_id": pin_id,
            "tolerance": 0.005,
            **dict(zip(("scope", "subject", "measure", "expected"), pin)),
            **pin[4],
        }
        for pin_id, pin in enumerate([*PASSING_PINS, *OTHER_PINS.values()])
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("worked"),
        pinned_values=pins,
        legacy_posts=[
            *(
                make_post(event_id, "event", event_start_date=datetime(2025, 3, 20, 18))
                for event_id in (10, 20)
            ),
            make_post(1, "product", event_id=10, ticket_capacity=8),
            make_post(2, "product", event_id=20, ticket_capacity=1),
        ],
        legacy_orders=[
            make_archive_order(1, 50.0, status="refunded"),
            make_archive_order(2, 120.0),
            make_archive_order(3, 0.0, "2025-03-05T16:00:00", parent_id=2),
        ],
        legacy_lines=[
            make_archive_line(1, 1, 50.0),
            make_archive_line(2, 2, 120.0, 2),
            make_archive_line(3, 3, 75.0, product_id=2),
        ],
        shop_log=[
            make_shop_order("new", 8000, orderNumber="N", discountCents=2000),
            make_shop_item("first", "new", 7000, eventKey="a"),
            make_shop_item("second", "new", 3000, eventKey="b"),
        ],
        payment_objects=[
            make_charge("1", 5000, 200, {"order_id": "1"}),
            make_refund("1", 5000),
            make_charge("2", 12000, 400, {"order_id": "2"}),
            make_charge("new", 8000, 300, {"OrderNumber": "N"}),
        ],
    )


def test_each_pin_gets_expected_verdict(spark, worked):
    verdicts = collect_by_key(
        build(spark, worked, "pin_verdicts")["pin_verdicts"], "pin_id", "verdict"
    )
    assert verdicts == dict(enumerate(["ok"] * len(PASSING_PINS) + list(OTHER_PINS)))


def test_incorrect_platform_rate_fails_only_platform_share_pins(spark, worked):
    rows = build(
        spark, worked, "pin_verdicts", settings=replace(DEFAULTS, platform_rate=0.41)
    )["pin_verdicts"]
    assert [
        row.measure for row in rows if row.pin_id < len(PASSING_PINS) and not row.passed
    ] == ["platform_share"] * 2
