"""Tests for the reports, using small synthetic inputs and hand-calculated expected values."""

from __future__ import annotations

import pytest

from seatledger.audits.conservation import attribution_balance
from seatledger.models import journeys
from seatledger.reports import ads, brief, ledger, markets, rollups, sellout, traffic
from seatledger.settings import DEFAULTS
from tests.rows import day, collect_by_key


@pytest.fixture
def table(spark):
    return lambda columns, *rows: spark.sql(
        f"FROM VALUES ({'), ('.join(rows)}) t({', '.join(columns.split())})"
    )


def test_monthly_rates_are_ratios_of_sums_over_reliable_days(table):
    kpis = table(
        """business_date metro_key sessions ticket_orders net_revenue ticket_net_revenue channel_ticket_orders
        unreliable""",
        "DATE '2026-06-01', NULL, 100, 1, 90D, 60D, 4, false",
        "DATE '2026-06-01', 'm', 0, 3, 240D, 240D, NULL, false",
        "DATE '2026-06-02', NULL, 300, 0, 0D, 0D, 0, false",
        "DATE '2026-06-20', NULL, 600, 1, 100D, 100D, 1, true",
    ).selectExpr(
        "*",
        "'Email' AS channel_group",
        "ticket_orders AS orders",
        "ticket_orders AS seats",
    )
    assert collect_by_key(
        rollups.compute_monthly_kpis(kpis),
        "group_value",
        "sessions net_revenue ticket_aov cvr",
    ) == {
        "all": (1000, 430, 80, 0.01),
        "Email": (1000, 430, 80, 0.01),
        "m": (0, 240, 80, None),
        None: (1000, 190, 80, None),
    }


def test_campaign_returns_are_null_on_a_zero_divisor(table):
    performance = table(
        "campaign_key spend orders net_revenue contribution",
        "'a', 10D, 1, 90D, 26D",
        "'a', 20D, 0, 0D, -20D",
        "'b', 0D, 0, 0D, 0D",
    ).selectExpr(
        "*",
        "'meta' AS platform",
        "'m' AS metro_key",
        "1 AS impressions",
        "1 AS clicks",
        "1 AS sessions",
    )
    returns = collect_by_key(
        rollups.compute_campaign_returns(performance),
        "group_value",
        "contribution roas cpa",
    )
    assert returns == {"a": (6, 3, 30), "b": (0, None, None), "m": (6, 3, 30)}


def test_year_over_year_date_range_is_inclusive_in_both_years(table):
    dates = (
        "2025-06-22",
        "2025-06-23",
        "2025-09-17",
        "2025-09-18",
        "2026-06-22",
        "2026-09-17",
        "2024-07-01",
    )
    orders = table(
        "business_date era order_type gross_revenue",
        *(f"DATE '{d}', 'e', 'ticket', 10.25D" for d in dates),
    )
    totals_by_year = collect_by_key(
        rollups.compare_year_over_year(orders), "order_year", "orders gross_revenue"
    )
    assert totals_by_year == {2025: (2, 20.5), 2026: (1, 10.25)}


def test_ledger_counts_transferred_seat_in_transfer_year(table):
    bookings = table(
        "purchase_date era booking_kind net_seats realized_revenue disputed_amount platform_share",
        "DATE '2024-12-31', 'legacy', 'purchase', 1, 50D, 0D, 19D",
        "DATE '2024-01-01', 'legacy', 'purchase', 2, 100D, 100D, -7D",
        "DATE '2025-01-01', 'legacy', 'transfer_in', 1, 50D, 0D, 19D",
    )
    metrics = "net_seats disputed_amount platform_share"
    totals = collect_by_key(
        ledger.summarise_ledger_by_year(bookings), "purchase_year booking_kind", metrics
    )
    assert totals == {
        (2024, "purchase"): (3, 100, 12),
        (2025, "transfer_in"): (1, 0, 19),
    }


def test_implied_fee_rate_excludes_fixed_fee_and_refunds(table):
    matched = table(
        "txn_type match_method amount fee",
        "'charge', 'order_number', 100D, 3.2D",
        "'payment', 'order_number', 300D, 9D",
        "'charge', 'none', 0D, 0D",
        "'refund', 'order_number', -100D, 0D",
    ).selectExpr("*", "DATE '2026-07-01' AS business_date")
    profile = collect_by_key(
        ledger.profile_charge_matches(matched),
        "match_method",
        "implied_fee_rate year_share",
    )
    assert profile == {
        "order_number": (pytest.approx(0.029), 2 / 3),
        "none": (None, 1 / 3),
    }


def test_transfer_lag_is_measured_between_business_dates(table):
    holdings = table(
        "order_item_key root_order_key transferred_at seats_held is_superseded",
        "'a', 'r', TIMESTAMP '2025-01-03 02:00:00', 0, true",
        "'b', 'r', TIMESTAMP '2025-01-10 12:00:00', 1, false",
        "'c', NULL, TIMESTAMP '2025-05-01 12:00:00', 0, false",
    )
    transfers = table("transfer_item_key realized_revenue", "'b', 30D", "'b', 35D")
    orders = table("order_key business_date", "'r', DATE '2025-01-01'")
    assert ledger.profile_transfer_lag(holdings, transfers, orders).collect() == [
        (2025, 3, 1, 1, 1, 65, 3, 5, 7, 9)
    ]


def test_sellout_lead_times_are_bucketed(table):
    events = [f"{days}, true, 2025" for days in (0, 1, 3, 4, 7, 8, 30, 31)] + [
        "14, true, 2023",
        "NULL, false, 2025",
    ]
    segments = table("days_before_at_sellout sold_out event_year", *events).selectExpr(
        "*", "true AS is_public"
    )
    shares = collect_by_key(
        sellout.compute_sellout_lead_time(segments), "bucket", "share"
    )
    assert shares == {
        "0": 1 / 8,
        "1-3": 2 / 8,
        "4-7": 2 / 8,
        "8-14": 1 / 8,
        "15-30": 1 / 8,
        "31+": 1 / 8,
    }


@pytest.fixture
def rooms(table):
    """Large rooms sell 50% more seats than small ones in 'up', and fewer in 'down'. Platform share is 20 per seat."""
    events = [
        "'up', 12, 12, 3",
        "'up', 20, 18, 3",
        "'down', 14, 9, 3",
        "'down', 18, 7, 3",
    ] * 10
    return table(
        "market capacity seats_sold event_month",
        *events,
        "'few', 14, 7, 10",
        "'few', 15, 6, 3",
    ).selectExpr(
        "*",
        "true AS is_public",
        "2025 AS event_year",
        "seats_sold >= capacity AS sold_out",
        "IF(sold_out, 7, NULL) AS days_before_at_sellout",
        "20D * seats_sold AS platform_share",
    )


def test_room_sizes_are_comparable_when_both_have_ten_events(rooms):
    columns = "small_avg_seats small_sold_out_share large_avg_seats comparable"
    comparison = collect_by_key(sellout.compare_room_sizes(rooms), "market", columns)
    assert comparison == {
        "up": (12, 1, 18, True),
        "down": (9, 0, 7, True),
        "few": (7, 0, None, False),
    }


def test_each_opportunity_is_sized_by_its_own_rule(rooms):
    assert collect_by_key(
        markets.opportunity_register(rooms),
        "opportunity market",
        "events seats gain_low gain_high",
    ) == {
        ("pricing", "up"): (10, 120, 240, 480),
        ("larger_rooms", "up"): (10, 120, 800, 1200),
        ("underfilled", "down"): (10, 110, 220, 220),
        ("smaller_rooms", "down"): (20, 160, None, None),
        ("fourth_quarter", "few"): (1, 7, pytest.approx(14), pytest.approx(14)),
    }


def test_unknown_spend_stays_null_and_unallocated_spend_is_reported_separately(table):
    outcomes = table(
        "venue_key event_date seats_sold platform_share ad_spend contribution",
        "'v', DATE '2026-07-31', 4, 100D, 30D, 70D",
        "'v', DATE '2026-07-01', 2, 50D, NULL, NULL",
        "NULL, NULL, 1, 20D, NULL, NULL",
    )
    allocation = table(
        "event_key report_date spend",
        "'e', DATE '2026-07-02', 30D",
        "NULL, DATE '2026-07-02', 5D",
    )
    result = markets.market_contribution(
        outcomes, table("venue_key city state", "'v', 'Elm', 'ZZ'"), allocation
    )
    assert collect_by_key(
        result,
        "market",
        "month_start events covered_events platform_share ad_spend contribution",
    ) == {
        "Elm, ZZ": (day("2026-07-01"), 2, 1, 150, 30, 70),
        "?, ?": (None, 1, 0, 20, None, None),
        "(unallocated)": (day("2026-07-01"), 0, 0, 0, 5, -5),
    }


def test_top_landing_pages_count_yesterdays_sessions_and_their_ticket_orders(table):
    session_rows = [
        f"'{key}', '{page}', DATE '2026-11-09'"
        for key, page in zip("1234", ("/b", "/b", "/c", "/a"))
    ]
    sessions = table(
        "session_key landing_page_path session_date",
        *session_rows,
        "'5', '/c', DATE '2026-11-10'",
    )
    bridge = table("order_key session_key", "'x', '1'", "'y', '1'", "'z', '2'")
    orders = table(
        "order_key order_type", "'x', 'ticket'", "'y', 'ticket'", "'z', 'gift_card'"
    )
    pages = brief.top_landing_pages(sessions, bridge, orders, DEFAULTS, limit=2)
    assert sorted(pages.collect()) == [(1, "/b", 2, 2), (2, "/a", 1, 0)]


def test_top_paid_terms_sum_the_last_seven_days(table):
    terms = table(
        "search_term report_date cost_micros clicks conversions",
        "'a', DATE '2026-11-03', 1500000, 1, 0.5D",
        "'a', DATE '2026-11-09', 1000000, NULL, 0.25D",
        "'b', DATE '2026-11-09', 2000000, 4, NULL",
        "'b', DATE '2026-11-02', 9000000, 9, 9D",
        "NULL, DATE '2026-11-09', 9000000, 9, 9D",
    )
    assert sorted(ads.top_search_terms(terms, DEFAULTS).collect()) == [
        (1, "a", 2.5, 1, 0.75),
        (2, "b", 2, 4, 0),
    ]


def test_top_organic_queries_window_ends_on_latest_date_per_property(table):
    facts = table(
        "property search_query report_date clicks",
        "'new', 'a', DATE '2026-10-28', 2",
        "'new', 'b', DATE '2026-10-01', 3",
        "'new', 'a', DATE '2026-09-30', 50",
        "'old', 'c', DATE '2025-01-01', 1",
    ).selectExpr("*", "'page_query' AS dimension_set", "10 AS impressions")
    top_queries = collect_by_key(
        traffic.get_top_organic_queries(facts, limit=1),
        "property",
        "search_query clicks",
    )
    assert top_queries == {"new": ("b", 3), "old": ("c", 1)}


def test_attribution_models_allocate_order_across_preceding_sessions(table):
    sessions = table(
        "session_key user_pseudo_id session_start_at channel_group",
        "'v.1', 'v', 1, 'Email'",
        "'v.2', 'v', 1, 'Direct'",
        "'v.3', 'v', 2, 'Email'",
        "'v.4', 'v', 3, 'Other'",
        "'v.5', 'v', 4, 'Referral'",
    )
    orders = table(
        "session_key net_revenue platform_share",
        "'v.4', 80D, 32D",
        "'gone', NULL, 0D",
        "NULL, 10D, 4D",
    )
    orders = orders.selectExpr("*", "DATE '2026-07-01' AS business_date")
    attributed = journeys.multi_touch_attribution(orders, sessions)
    assert collect_by_key(attributed, "model channel_group", "orders net_revenue") == {
        ("first_touch", "Email"): (1, 80),
        ("last_touch", "Other"): (1, 80),
        ("linear", "Email"): (0.5, 40),
        ("linear", "Direct"): (0.25, 20),
        ("linear", "Other"): (0.25, 20),
        **{(model, "Unattributed"): (2, 10) for model in journeys.ATTRIBUTION_MODELS},
    }
    balance = attribution_balance(
        attributed.filter("channel_group != 'Direct'"), orders
    )
    assert collect_by_key(balance, "model", "passed") == {
        "first_touch": True,
        "last_touch": True,
        "linear": False,
    }


def test_funnel_requires_checkout_between_view_and_purchase(table):
    paths = {
        "tied": "v1 c1 p1",
        "again": "c1 v2 c3 c3 p4",
        "around": "c1 v2 p3 c4",
        "no view": "c1 p2",
        "idle": "",
    }
    event_names = {"v": "view_item", "c": "begin_checkout", "p": "purchase"}
    hits = (
        f"'{key}', '{event_names[hit[0]]}', {hit[1]}"
        for key, path in paths.items()
        for hit in path.split()
    )
    sessions = table(
        "session_key session_date channel_group",
        *(f"'{key}', date(NULL), 'Direct'" for key in paths),
    )
    funnel = journeys.checkout_funnel(
        sessions, table("session_key event_name event_at", *hits)
    )
    assert collect_by_key(
        funnel, "stage", "sessions_seen sessions_in_order dropped step_rate"
    ) == {
        "session": (5, 5, None, None),
        "view_item": (3, 3, 2, 0.6),
        "begin_checkout": (4, 3, 0, 1),
        "purchase": (4, 2, 1, 2 / 3),
    }
