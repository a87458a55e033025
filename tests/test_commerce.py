"""Tests for orders, payments, transfers, identity resolution and line economics, using hand-computed synthetic cases."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest

from tests.rows import (
    make_archive_line,
    make_archive_order,
    build,
    make_charge,
    day,
    make_dispute,
    collect_by_key,
    write_landing_tables,
    make_post,
    record,
    make_refund,
    make_shop_item,
    make_shop_order,
    make_transaction,
)

TICKET, LATER_TICKET, GIFT_CARD, PENS = 1, 2, 3, 4
ANA, BO = (
    hashlib.sha256(f"{name}@mail.example".encode()).hexdigest()
    for name in ("ana", "bo")
)


def make_transfer_order(
    order_id: int, parent_id: int, created_at="2025-03-05T16:00:00", **columns
) -> dict:
    return make_archive_order(order_id, 0.0, created_at, parent_id=parent_id, **columns)


def paid_by(name: str) -> dict:
    return {"receipt_email": f"{name}@mail.example"}


POSTS = [
    make_post(TICKET, "product", event_id=11, ticket_capacity=10),
    make_post(LATER_TICKET, "product", event_id=12, ticket_capacity=10),
    make_post(GIFT_CARD, "product", title="A GIFT Certificate"),
    make_post(PENS, "product", title="Pens"),
    make_post(11, "event", event_start_date=datetime(2025, 3, 3, 19)),
    make_post(12, "event", event_start_date=datetime(2025, 4, 1, 19)),
]
SHOP_RECORDS = [
    # A discount of 20 and a service fee of 8 are prorated across lines of 90 and 30.
    make_shop_order(
        "split",
        10800,
        discountCents=2000,
        serviceFeeCents=800,
        checkoutSessionKey="CS-1",
        customerHash=ANA,
    ),
    make_shop_order(
        "abandoned",
        100,
        status="Abandoned",
        checkoutSessionKey="cs-1",
        updated="2026-08-01T00:00:00",
    ),
    make_shop_item("split-a", "split", 9000, ticketKey="t-a"),
    make_shop_item("split-b", "split", "3000", ticketKey="t-b"),
    record("tickets", "t-a", status="Used"),
    record("tickets", "t-b", status="Refunded"),
    record(
        "refunds",
        "r-1",
        orderKey="split",
        status="Succeeded",
        amountCents=2800,
        createdAt="2026-07-02T03:00:00Z",
    ),
    record("refunds", "r-2", orderKey="split", status="Failed", amountCents=9900),
    make_shop_order("overdone", 0, discountCents=14000),
    make_shop_item("overdone-a", "overdone", 7500),
    make_shop_order("unmatched", 10000, orderNumber="N-9"),
    make_shop_item("unmatched-old", "unmatched", 10000, status="Transferred"),
    make_shop_item("unmatched-new", "unmatched", 10000, quantity=None),
    make_shop_order("numbered", None, orderNumber="N-1"),
    make_shop_order(
        "copy",
        5000,
        source="wordpressImport",
        wordpressOrderId=72,
        customerHash=BO,
        orderNumber="72",
    ),
]
ORDERS = [
    # Three seats on two lines. Transfers 99 and 100 request two each at the same time, superseding the older 101.
    make_archive_order(10, 200.0, customer_id=5),
    make_transfer_order(99, 10),
    make_transfer_order(100, 10),
    make_transfer_order(101, 10, "2025-02-01T16:00:00"),
    # One seat transferred six times.
    make_archive_order(20, 60.0),
    *(make_transfer_order(order_id, order_id - 1) for order_id in range(21, 27)),
    # A transfer cycle, and a transfer whose parent was never paid.
    make_transfer_order(31, 32),
    make_transfer_order(32, 31),
    make_archive_order(33, 60.0, status="failed"),
    make_transfer_order(34, 33),
    # A root order without ticket lines.
    make_archive_order(40, 25.0),
    make_transfer_order(41, 40),
    # An order marked refunded after a lost dispute; a failed refund; a refund one cent short.
    make_archive_order(50, 70.0, status="refunded"),
    make_archive_order(51, 70.0),
    make_archive_order(52, 140.0, "2025-03-04T16:00:00"),
    # Identity resolution: an account's second order, an account with no customer hash, and an imported order.
    make_archive_order(70, 50.0, "2025-06-01T16:00:00", customer_id=5),
    make_archive_order(71, 50.0, customer_id=6),
    make_archive_order(72, 50.0),
    make_archive_order(73, -5.0),
]
LINES = [
    make_archive_line(9, 10, 50.0, subtotal=80.0),
    make_archive_line(10, 10, 150.0, quantity=2),
    make_archive_line(99, 99, 130.0, 2, LATER_TICKET),
    make_archive_line(100, 100, 130.0, 2, LATER_TICKET),
    make_archive_line(101, 101, 65.0, None, LATER_TICKET),
    *(
        make_archive_line(order_id, order_id, 60.0)
        for order_id in (*range(20, 27), 31, 32, 34, 41)
    ),
    make_archive_line(40, 40, 25.0, product_id=PENS),
    make_archive_line(50, 50, 70.0),
    make_archive_line(50, 50, 70.0),
    make_archive_line(51, 51, 70.0),
    make_archive_line(52, 52, 70.0),
    make_archive_line(53, 52, 70.0),
    make_archive_line(70, 70, 20.0),
    make_archive_line(71, 70, 30.0, product_id=GIFT_CARD),
    make_archive_line(72, 72, 50.0, product_id=404),
    make_archive_line(80, 404, 50.0),
]
PAYMENTS = [
    make_charge(
        "split",
        10800,
        None,
        {"CheckoutSessionKey": "Cs-1"},
        fetched="2026-07-01T16:01:00",
    ),
    make_charge(
        "split", 10800, 400, {"CheckoutSessionKey": "Cs-1", "OrderNumber": "N-9"}
    ),
    make_charge(
        "numbered", 100, 3, {"CheckoutSessionKey": "unknown", "OrderNumber": "N-1"}
    ),
    make_charge("10", 20000, 800, {"order_id": 10}, paid_by("ana")),
    make_charge("50", 7000, 200, None, {"description": "Shop - Order #50"}),
    make_dispute("50", 7000, fee=1500),
    make_charge("51", 7000, 200, {"order_id": "51"}),
    make_refund("51", 7000),
    make_refund("51", 7000, "refund_failure"),
    make_charge("52", 14000, 0, {"order_id": "52"}),
    make_refund("52", 13999),
    make_charge("adhoc", 500, 10, {"AdHocChargeGuid": "G"}),
    make_charge("imported", 500, 10, {"OrderNumber": "72"}),
    make_transaction("txn_fee", "account_fee", -100, 0, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    landing_tables = {
        "legacy_posts": POSTS,
        "shop_log": SHOP_RECORDS,
        "legacy_orders": ORDERS,
        "legacy_lines": LINES,
    }
    data_dir = write_landing_tables(
        tmp_path_factory.mktemp("commerce"), payment_objects=PAYMENTS, **landing_tables
    )
    table_names = "first_orders payment_order_match transfer_roots seat_transfers seat_moves ticket_bookings"
    return build(
        spark,
        data_dir,
        *table_names.split(),
        "customer_lifetime",
        "orders_reconciliation",
    )


def get_bookings(tables, columns: str, *keys: str) -> list:
    bookings = collect_by_key(tables["ticket_bookings"], "order_item_key", columns)
    return [bookings[key] for key in keys]


def test_orders_exclude_unpaid_and_are_classified_by_line_items(tables):
    orders = collect_by_key(
        tables["first_orders"],
        "order_key",
        "order_type seats gross_revenue net_revenue",
    )
    assert not {"abandoned", "copy", "woo-33", "woo-73"} & set(orders)
    assert orders["split"] == ("ticket", 2, 108.0, 80.0)
    assert orders["numbered"] == ("other", 0, None, None)
    assert orders["woo-50"] == ("ticket", 1, 70.0, 0.0)
    assert [orders[f"woo-{n}"][0] for n in (70, 40, 72)] == [
        "gift_card",
        "materials",
        "other",
    ]


def test_charges_match_orders_by_join_key_priority(tables):
    matches = collect_by_key(
        tables["payment_order_match"], "txn_id", "order_key match_method"
    )
    assert matches["txn_split"] == ("split", "checkout_session")
    assert matches["txn_numbered"] == ("numbered", "order_number")
    assert matches["txn_10"] == ("woo-10", "woo_metadata")
    assert (
        matches["txn_50"] == matches["txn_50_dispute"] == ("woo-50", "woo_description")
    )
    assert matches["txn_adhoc"] == (None, "adhoc")
    assert matches["txn_imported"] == matches["txn_fee"] == (None, "none")


def test_order_amounts_are_prorated_by_line_value(tables):
    columns = "realized_revenue refunded_amount processing_fee platform_share instructor_share is_cancelled"
    assert get_bookings(tables, columns, "split-a", "split-b") == [
        (81.0, 21.0, 3.0, 22.8, 34.2, False),
        (27.0, 7.0, 1.0, 7.6, 11.4, True),
    ]


def test_discount_is_capped_at_list_value(tables):
    assert get_bookings(
        tables, "discount realized_revenue fee_source net_seats", "overdone-a"
    ) == [(75.0, 0.0, "none", 1)]


def test_estimated_fee_is_allocated_to_replacement_line(tables):
    assert get_bookings(
        tables,
        "realized_revenue processing_fee fee_source",
        "unmatched-old",
        "unmatched-new",
    ) == [
        (0.0, 0.0, "estimated"),
        (100.0, 3.2, "estimated"),
    ]


def test_refunds_and_disputes(tables):
    columns = "refunded_amount disputed_amount net_distributable is_cancelled"
    assert get_bookings(tables, columns, "woo-li-50", "woo-li-51", "woo-li-52") == [
        (0.0, 70.0, -17.0, True),
        (0.0, 0.0, 68.0, False),
        (69.995, 0.0, 0.005, True),
    ]


def test_sale_date_is_capped_at_event_date(tables):
    assert get_bookings(tables, "sale_date days_before_event", "woo-li-52") == [
        (day("2025-03-03"), -1)
    ]


def test_transfer_roots_resolve_up_to_depth_five(tables):
    roots = collect_by_key(
        tables["transfer_roots"], "order_key", "root_order_key depth"
    )
    assert [roots[f"woo-{n}"] for n in range(21, 26)] == [
        ("woo-20", depth) for depth in range(1, 6)
    ]
    assert {roots[f"woo-{n}"] for n in (26, 31, 32, 34)} == {(None, None)}


def test_seats_are_allocated_to_latest_transfers(tables):
    transfers = collect_by_key(
        tables["seat_transfers"], "order_key", "hold_rank seats_held is_superseded"
    )
    assert [transfers[f"woo-{n}"] for n in (100, 99, 101)] == [
        (1, 2, False),
        (2, 1, False),
        (3, 0, True),
    ]
    assert [transfers[f"woo-{n}"] for n in (24, 25, 26)] == [
        (None, 0, True),
        (1, 1, False),
        (None, 0, False),
    ]
    assert transfers["woo-41"] == (1, 1, False)


def test_seats_move_from_root_lines_in_lexicographic_order(tables):
    assert collect_by_key(
        tables["seat_moves"], "transfer_item_key", "root_item_key seats_moved"
    ) == {
        "woo-li-100": ("woo-li-10", 2),
        "woo-li-99": ("woo-li-9", 1),
        "woo-li-25": ("woo-li-20", 1),
    }


def test_amounts_are_reallocated_with_transferred_seats(tables):
    columns = "booking_kind seats realized_revenue discount processing_fee fee_source is_cancelled"
    assert get_bookings(
        tables, columns, *(f"woo-li-{n}" for n in (9, 99, 100, 101, 41, 34))
    ) == [
        ("purchase", 0, 0.0, 0.0, 0.0, "actual", False),
        ("transfer_in", 1, 50.0, 30.0, 2.0, "actual", False),
        ("transfer_in", 2, 150.0, 0.0, 6.0, "actual", False),
        ("transfer_superseded", 0, 0.0, 0.0, 0.0, "none", True),
        ("transfer_in", 1, 0.0, 0.0, 0.0, "none", False),
        ("unpaid_zero_total", 1, 60.0, 0.0, 0.0, "none", False),
    ]


def test_identity_resolution_uses_highest_priority_source(tables):
    identity = collect_by_key(
        tables["first_orders"], "order_key", "customer_hash identity_source"
    )
    assert identity["split"] == (ANA, "cms")
    assert identity["woo-10"] == (ANA, "stripe")
    assert identity["woo-72"] == (BO, "cms_import")
    assert identity["woo-70"] == (ANA, "woo_propagated")
    assert identity["woo-71"][1] == "woo_surrogate"
    assert identity["woo-99"] == (ANA, "transfer_parent")
    assert identity["woo-20"] == identity["woo-21"] == (None, "unresolved")


def test_transfer_dated_before_purchase_is_not_first_order(tables):
    assert {row.order_key for row in tables["first_orders"] if row.is_first_order} == {
        "woo-10",
        "woo-71",
        "woo-72",
    }


def test_customer_lifetime_spans_legacy_and_current_shops(tables):
    columns = "lifetime_orders eras_seen days_to_second_order lifetime_events lifetime_seats lifetime_net_revenue"
    customers = collect_by_key(tables["customer_lifetime"], "customer_hash", columns)
    assert customers[ANA] == (3, ["current", "legacy"], 92, 2, 5, 300)


def test_reconciliation_flags_only_current_era_dates(tables):
    reconciliation = collect_by_key(
        tables["orders_reconciliation"],
        "business_date",
        "adhoc_amount variance_amount refund_variance flagged",
    )
    assert reconciliation[day("2026-07-01")] == (5.0, 208.0 - 594.0, -181.99, True)
    assert reconciliation[day("2025-06-01")] == (0.0, 50.0, None, False)
