"""Tests for ad spend, attribution, marts and reports, using a synthetic week with hand-calculated results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from seatledger.operators.relational import create_local_table
from seatledger.plans.lineage import derive_table
from seatledger.reports import ads, brief
from seatledger.settings import DEFAULTS
from seatledger.staging.ads import current_campaigns, search_report
from tests.rows import (
    make_ad_row,
    make_area,
    build,
    day,
    make_landing_df,
    make_hit,
    collect_by_key,
    write_landing_tables,
    record,
    make_shop_item,
    make_shop_order,
)

FIRST, SECOND, THIRD = (f"0000000{n}-0000-4000-8000-000000000000" for n in (1, 2, 3))
MONDAY, TUESDAY, WEDNESDAY = map(day, ("2026-11-02", "2026-11-03", "2026-11-04"))
CSV = "date,campaign,spend,impressions,clicks\n2026-11-02,Brand,30,1,1\n2026-11-02,BRAND,10,1,1\n"
# Without fees, the platform's share of each seat is 40 dollars.
NO_FEE_SETTINGS = replace(
    DEFAULTS, estimated_fee_rate=0.0, estimated_fee_fixed=0.0, curve_days=1
)


def order(order_key: str, order_date: str, *event_keys: str) -> list[dict]:
    line_items = [
        make_shop_item(f"{order_key}-{n}", order_key, 10000, eventKey=event_key)
        for n, event_key in enumerate(event_keys)
    ]
    return [
        make_shop_order(
            order_key,
            10000 * len(event_keys),
            f"{order_date}T16:00:00Z",
            customerHash="c",
        ),
        *line_items,
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    ad_click_columns = {"collected_traffic_source": {"gclid": "click"}}
    return write_landing_tables(
        tmp_path_factory.mktemp("marketing"),
        shop_log=[
            record("events", "a", eventDate="2026-11-05", metroKey="north", capacity=2),
            record("events", "b", eventDate="2026-11-05", metroKey="north"),
            record("events", "c", eventDate="2026-11-05", metroKey="south", capacity=4),
            record("events", "before ads", eventDate="2026-07-01", capacity=4),
            record("events", "undated", capacity=4),
            *order(FIRST, "2026-11-02", "a", "a", "b"),
            *order(SECOND, "2026-11-03", "a"),
            *order(THIRD, "2026-11-02", "c"),
        ],
        web_hits=[
            make_hit(
                "v",
                1,
                "2026-11-02T15:00",
                "purchase",
                transaction_id=FIRST,
                columns=ad_click_columns,
            ),
            make_hit("v", 1, "2026-11-03T15:00", "purchase", transaction_id=SECOND),
            make_hit(
                "w",
                1,
                "2026-11-02T15:00",
                source="Pinterest",
                medium="paid",
                campaign=" brand ",
            ),
        ],
        ad_reports=[
            make_ad_row("search_campaigns", 1, "2026-10-01", campaign_name="Old name"),
            make_ad_row(
                "search_campaigns", 1, "2026-11-09", campaign_name="North | Classes"
            ),
            *(
                make_ad_row("search_stats", 1, "2026-11-02", cost_micros=45_000_000)
                for _ in range(2)
            ),
            make_ad_row("search_stats", 1, "2026-11-04", cost_micros=25_000_000),
            make_ad_row("search_stats", 404, "2026-11-02", cost_micros=1_000_000),
            make_ad_row("search_clicks", 9, "2026-11-01", gclid="click"),
            make_ad_row("search_clicks", 1, "2026-11-02", gclid="click"),
            make_ad_row(
                "social_daily",
                5,
                "2026-11-02",
                account_id="act_own",
                campaign_name=" Zero ",
                spend=0.0,
            ),
            make_ad_row(
                "social_daily", 6, "2026-11-02", account_id="act_other", spend=99.0
            ),
        ],
        spend_files=[
            {"file_path": f"spend/{platform}/a.csv", "file_version": 1, "content": CSV}
            for platform in ("meta", "pinterest")
        ],
        geo_areas=[
            make_area("north", "metro", 0, 0, 10, campaign_prefixes=["North", None])
        ],
    )


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    names = (
        "ad_spend_allocation booking_curve event_economics paid_performance daily_kpis"
    )
    return build(spark, data_dir, *names.split(), settings=NO_FEE_SETTINGS)


@pytest.mark.parametrize(
    ("changes", "campaigns"),
    [
        ({}, {"google 1", "meta 5", "pinterest brand"}),
        (
            {"social_connector_enabled": False},
            {"google 1", "meta brand", "pinterest brand"},
        ),
        (
            {"search_ads_enabled": False, "disabled_sources": {"spend_files"}},
            {"meta 5"},
        ),
    ],
)
def test_spend_sources_can_be_disabled(spark, data_dir, changes, campaigns):
    spend_df = derive_table(
        spark, data_dir, "unified_ad_spend", replace(DEFAULTS, **changes)
    )
    assert {
        f"{row.platform} {row.campaign_key}" for row in spend_df.collect()
    } == campaigns


def test_allocates_spend_by_seats_and_keeps_unallocated_spend(tables):
    assert collect_by_key(
        tables["ad_spend_allocation"], "report_date metro_key event_key", "spend"
    ) == {
        (MONDAY, "north", "a"): 60,
        (MONDAY, "north", "b"): 30,
        (MONDAY, None, "a"): 20,
        (MONDAY, None, "b"): 10,
        (MONDAY, None, "c"): 10,
        (WEDNESDAY, "north", None): 25,
    }


def test_booking_curve_starts_at_first_sale_and_caps_percentages(tables):
    columns = "seats_sold cumulative_seats cumulative_ad_spend remaining_capacity pct_sold has_spend_data"
    curve = collect_by_key(
        tables["booking_curve"], "event_key days_until_event", columns
    )
    assert [curve["a", days] for days in (3, 2, 1, 0)] == [
        (2, 2, 80, 0, 1.0, True),
        (1, 3, 80, 0, 1.0, False),
        (0, 3, 80, 0, 1.0, True),
        (0, 3, 80, 0, 1.0, False),
    ]
    assert curve["b", 0] == (0, 1, 40, None, None, False)
    assert len(curve) == 3 * 4 + 2


def test_contribution_is_null_without_spend_data(tables):
    columns = "utilisation utilisation_band sold_out ad_spend contribution days_before_at_25pct days_before_at_sellout"
    events = collect_by_key(tables["event_economics"], "event_key", columns)
    assert events["a"] == (1.5, "95-100", True, 80, 40, 3, 3)
    assert events["b"] == (None, None, False, 40, 0, None, None)
    assert events["c"] == (0.25, "<40", False, 10, 30, 3, None)
    assert (
        events["before ads"]
        == events["undated"]
        == (0, "<40", False, None, None, None, None)
    )


def test_session_with_orders_on_two_dates_is_counted_once(tables):
    columns = "sessions orders seats net_revenue contribution cpa"
    campaigns = collect_by_key(
        tables["paid_performance"], "report_date campaign_name", columns
    )
    assert campaigns[MONDAY, "North | Classes"] == (1, 2, 4, 400, 70, 45)
    assert campaigns[MONDAY, "BRAND"] == (1, 0, 0, 0, -40, None)


def test_conversion_rate_is_reported_on_null_metro_row(tables):
    columns = "sessions orders new_customers channel_ticket_orders cvr aov"
    kpis = collect_by_key(
        tables["daily_kpis"], "business_date channel_group metro_key", columns
    )
    assert kpis[MONDAY, "Paid Search", None] == (1, 0, 0, 1, 1.0, None)
    assert kpis[MONDAY, "Paid Search", "north"] == (0, 1, 1, None, None, 300)
    assert kpis[TUESDAY, "Paid Search", None] == (0, 0, 0, 1, None, None)
    assert kpis[MONDAY, "Unattributed", "south"] == (0, 1, 0, None, None, 100)


def test_headline_and_alerts(spark):
    schema = """business_date date, sessions bigint, ticket_orders bigint, net_revenue double,
        ticket_net_revenue double, unreliable boolean"""
    daily_rows = [
        (day("2026-11-09"), 300, 0, 0.3, 0.0, False),
        (day("2026-11-02"), 401, 0, 0.4, 0.0, False),
        (day("2026-11-04"), 100, 4, 200.0, 200.0, True),
        (day("2026-11-10"), 999, 9, 999.0, 999.0, False),
    ]
    headline_df = brief.headline(
        create_local_table(spark, daily_rows, schema), DEFAULTS
    )
    metrics = collect_by_key(
        headline_df, "comparison metric", "current_value prior_value change_note"
    )
    assert metrics["day", "orders"] == metrics["day", "cvr"] == (0, 0, "n/a")
    assert metrics["week", "ticket_aov"] == (50, 0, "new")
    assert metrics["week", "cvr"][:2] == (None, 0)
    fired_alerts = {
        key
        for key, fired in collect_by_key(
            brief.alerts(headline_df), "comparison alert", "fired"
        ).items()
        if fired
    }
    assert fired_alerts == {
        ("day", "sessions_down"),
        ("day", "zero_orders"),
        ("week", "unreliable_tracking"),
    }


def test_pacing_flags_shared_budgets_and_movers(spark):
    def make_campaign_rows(
        campaign_id: int,
        cost_micros: int,
        budget_id=None,
        primary_status="ELIGIBLE",
        status="ENABLED",
        impressions=1,
    ):
        snapshot = {
            "status": status,
            "primary_status": primary_status,
            "budget_id": budget_id,
        }
        return [
            make_ad_row(
                "search_campaigns",
                campaign_id,
                "2026-11-10",
                budget_micros=100_000_000,
                **snapshot,
            ),
            make_ad_row(
                "search_stats",
                campaign_id,
                "2026-11-09",
                cost_micros=cost_micros,
                impressions=impressions,
            ),
        ]

    rows = make_campaign_rows(1, 95_000_000, 1) + make_campaign_rows(2, 94_999_999, 1)
    rows += make_campaign_rows(3, 9_000_001) + make_campaign_rows(4, 0, impressions=0)
    rows += make_campaign_rows(
        5, 1_000_000, primary_status="LIMITED"
    ) + make_campaign_rows(6, 500_000_000, 6, status="PAUSED")
    reports_df = make_landing_df(spark, "ad_reports", rows)
    pacing_df = ads.pacing(
        current_campaigns(reports_df),
        search_report(reports_df, "search_stats"),
        DEFAULTS,
    )
    flags = collect_by_key(pacing_df, "campaign_id", "flag")
    assert flags == {
        1: "budget_capped",
        2: None,
        3: None,
        4: "no_impressions",
        5: "LIMITED",
    }
    totals = collect_by_key(
        ads.account_totals(pacing_df), "period", "cost cpc daily_budget budget_used"
    )
    assert totals == {"yesterday": (200, 0, 200, 1.0), "last_7": (200, 0, 200, None)}
    assert collect_by_key(
        ads.movers(pacing_df, costliest=2, limit=4), "place", "campaign_id"
    ) == {1: 1, 2: 2, 3: 5}
