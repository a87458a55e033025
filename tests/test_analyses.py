"""Tests for peer benchmarks, sell-out analysis and rollups, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from seatledger.models.demand import peer_benchmarks
from seatledger.operators.relational import create_local_table
from seatledger.reports import rollups, sellout
from seatledger.settings import DEFAULTS
from tests.rows import day, collect_by_key


def test_peers_are_similar_events_from_preceding_year(spark):
    friday = day("2026-11-20")

    def make_event(
        key: str,
        days_earlier: int,
        utilisation,
        status=None,
        category=None,
        metro="north",
        contribution=1.0,
    ):
        return (
            key,
            friday - timedelta(days_earlier),
            utilisation,
            status,
            category,
            metro,
            contribution,
        )

    peers = [make_event(f"peer {n}", 7 * n, n / 10) for n in (2, 3, 4, 5)]
    peers += [
        make_event("oldest", 365, 0.0, contribution=None),
        make_event("blank", 11, 0.9, "publish", "", contribution=None),
    ]
    non_peers = [
        make_event("too old", 366, 1.0),
        make_event("not held yet", 10, 1.0),
        make_event("weekend", 13, 1.0),
        make_event("trashed", 14, 1.0, status="Trash"),
        make_event("other kind", 14, 1.0, category="Kids"),
        make_event("nowhere", 14, 1.0, metro=None),
    ]
    schema = """event_key string, event_date date, utilisation double, status string, category string,
        metro_key string, contribution_per_available_seat double"""
    events_df = create_local_table(
        spark, [make_event("new", 0, 0.5), *peers, *non_peers], schema
    ).selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS days_before_at_50pct",
        "utilisation AS share_per_available_seat",
    )
    columns = "peer_count median_utilisation utilisation_vs_peers contribution_peers median_contribution pace_peers"
    benchmarks = collect_by_key(
        peer_benchmarks(events_df, DEFAULTS), "event_key", columns
    )
    assert benchmarks["new"] == (
        6,
        pytest.approx(0.35),
        pytest.approx(0.15),
        4,
        None,
        0,
    )
    assert benchmarks["nowhere"] == (0, None, None, 0, None, 0)


def test_assigns_class_types_and_bands(spark):
    expected = {
        ("ONLINE Brush Night", 59.99, 12): ("Virtual", "<$60", "<=12"),
        ("Eastern Scripts", 64.5, 13): ("Themed / seasonal", "$60-64", "13-16"),
        ("Steampunk Letters", 84.99, 30): ("Private / corporate", "$75-84", "21-30"),
        ("Calligraphy", 85.0, 31): ("Modern calligraphy", "$85+", "31+"),
        (None, None, None): ("Other", "$85+", "31+"),
    }
    rows = [(n, *event) for n, event in enumerate(expected)]
    events_df = create_local_table(
        spark, rows, "event_key int, title string, ticket_price double, capacity bigint"
    )
    banded_df = sellout.with_class_bands(events_df.drop("ticket_price"), events_df)
    assert (
        collect_by_key(
            banded_df,
            "title ticket_price capacity",
            "class_type price_band capacity_band",
        )
        == expected
    )


def test_sell_through_uses_ratios_of_sums(spark):
    rows = [
        ("Elm", 10, 11, 7, 60.0, 300.0),
        ("Elm", 30, 12, None, None, 100.0),
        ("Oak", 10, 3, None, 70.0, 80.0),
    ]
    schema = """market string, capacity bigint, seats_sold bigint, days_before_at_sellout bigint,
        ticket_price double, platform_share double"""
    segments_df = create_local_table(spark, rows, schema).selectExpr(
        "*", "seats_sold >= capacity AS sold_out"
    )
    sell_through_df = sellout.compute_sell_through(
        segments_df, (sellout.Breakdown("market", "true", min_events=2),)
    )
    columns = "reportable fill empty_seats early_7_share early_14_share under_40_share avg_price share_per_seat"
    assert collect_by_key(sell_through_df, "group_value", columns) == {
        "Elm": (True, 23 / 40, 17, 0.5, 0.0, 0.0, 60.0, 10.0),
        "Oak": (False, 0.3, 7, 0.0, 0.0, 1.0, 70.0, 8.0),
    }


def test_cohorts_count_a_customer_once_per_month(spark):
    orders = [
        ("a", "2025-12-31"),
        ("a", "2026-01-01"),
        ("a", "2026-01-30"),
        ("b", "2025-12-01"),
        (None, "2026-01-01"),
    ]
    rows = [(customer, day(order_date), False) for customer, order_date in orders] + [
        ("b", day("2026-01-05"), True)
    ]
    orders_df = create_local_table(
        spark, rows, "customer_hash string, business_date date, is_transfer boolean"
    )
    cohorts_df = rollups.build_retention_cohorts(
        orders_df.selectExpr("*", "10D AS net_revenue")
    )
    assert collect_by_key(cohorts_df, "months_since", "customers orders retention") == {
        0: (2, 2, 1.0),
        1: (1, 2, 0.5),
    }
