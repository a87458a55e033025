"""Tests for sessionization, phantom referrals, channel grouping and the purchase bridge, using synthetic hits."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta

from seatledger.models import sessions
from seatledger.operators.relational import create_local_table
from seatledger.reports.traffic import traffic_report
from seatledger.settings import DEFAULTS
from seatledger.staging.hits import flatten
from seatledger.streaming import lookback
from tests.rows import parse_utc, day, make_landing_df, make_hit, collect_by_key

SIGN_IN_SOURCE = DEFAULTS.signin_source


def make_flat_hits(spark, rows):
    return flatten(make_landing_df(spark, "web_hits", rows))


def make_settings_as_of(timestamp: str):
    return replace(DEFAULTS, as_of=parse_utc(timestamp))


def test_reads_only_daily_shards_on_or_after_start_date(spark):
    shards = ("20260101", "intraday_20260101", "20241231", "202601011")
    hits = make_flat_hits(
        spark, [make_hit(shard, 1, "2026-01-01T10:00", shard=shard) for shard in shards]
    )
    assert [row.user_pseudo_id for row in hits.collect()] == ["20260101"]


def test_session_uses_first_non_placeholder_values(spark):
    last_click = {
        "session_traffic_source_last_click": {
            "manual_campaign": {"campaign_name": "spring"}
        }
    }
    hits = [
        make_hit(
            "a", 1, "2026-01-01T23:59", "session_start", source=" (Not Set) ", medium=""
        ),
        make_hit(
            "a",
            1,
            "2026-01-02T00:01",
            page_location="https://x.example/b",
            source="bing",
            session_engaged="1",
        ),
        make_hit(
            "a",
            1,
            "2026-01-02T00:01",
            page_location="https://x.example/a",
            campaign="tag",
        ),
        make_hit("a", 1, "2026-01-09T00:00", source="later", columns=last_click),
        make_hit(None, 1, "2026-01-01T10:00"),
        make_hit("a", None, "2026-01-01T10:00"),
        {**make_hit("a", 2, "2026-01-01T10:00"), "event_params": None},
    ]
    columns = "session_date landing_page source medium campaign engaged page_views"
    assert collect_by_key(
        sessions.sessionize(make_flat_hits(spark, hits)), "session_key", columns
    ) == {
        "a.1": (
            day("2026-01-01"),
            "https://x.example/a",
            "bing",
            None,
            "spring",
            True,
            3,
        )
    }


def test_channels_follow_the_first_matching_rule(spark):
    expected_channels = {
        ("Bing", "CPC"): "Paid Search",
        ("partner", "cpc"): "Paid Social",
        ("instagram", "organic"): "Organic Social",
        ("ecosia", "referral"): "Organic Search",
        ("eu.klaviyo", None): "Email",
        (None, None): "Direct",
        ("blog.example", "referral"): "Referral",
        (" google", "paidsearch"): "Other",
    }
    hits = [
        make_hit(channel, 1, "2026-01-01", source=source, medium=medium)
        for (source, medium), channel in expected_channels.items()
    ]
    ad_click = {"collected_traffic_source": {"gclid": "g"}}
    hits.append(
        make_hit(
            "Paid Search",
            2,
            "2026-01-01",
            source="bing",
            medium="Organic",
            campaign="x",
            columns=ad_click,
        )
    )
    rows = sessions.web_sessions(make_flat_hits(spark, hits)).collect()
    assert len(rows) == 9 and all(
        row.channel_group == row.user_pseudo_id for row in rows
    )
    assert collect_by_key(rows, "session_key", "source medium campaign")[
        "Paid Search.2"
    ] == ("google", "cpc", None)


def test_phantom_sessions_inherit_attribution_within_thirty_whole_minutes_without_chaining(
    spark,
):
    def make_visitor_hits(visitor: str, *referrals: tuple[str, str]) -> list[dict]:
        first_hit = make_hit(
            visitor, 0, "2026-01-01T10:00:00", source="google", medium="cpc"
        )
        return [
            first_hit,
            *(
                make_hit(visitor, n, f"2026-01-01T{time}", source=site)
                for n, (time, site) in enumerate(referrals, 1)
            ),
        ]

    hits = make_visitor_hits("soon", ("10:30:59", SIGN_IN_SOURCE)) + make_visitor_hits(
        "late", ("10:31:00", SIGN_IN_SOURCE)
    )
    hits += make_visitor_hits(
        "twice",
        ("10:05", "Checkout.Pay.Example"),
        ("10:10", "pay.example"),
        ("10:15", "repay.example"),
    )
    reattributed = collect_by_key(
        sessions.web_sessions(make_flat_hits(spark, hits)),
        "session_key",
        "inherited source medium campaign",
    )
    assert (
        reattributed["soon.1"]
        == reattributed["twice.1"]
        == (True, "google", "cpc", None)
    )
    assert (
        reattributed["late.1"]
        == reattributed["twice.2"]
        == (False, "(direct)", "(none)", "(direct)")
    )
    assert reattributed["twice.3"] == (False, "repay.example", "(none)", None)


def test_time_slicing_preserves_reattribution_for_high_volume_visitor(spark):
    rng = random.Random(4)
    start_times = (
        parse_utc("2026-01-01") + timedelta(minutes=rng.randrange(30_000))
        for _ in range(2000)
    )
    session_rows = sorted(
        (start, f"s{n}", rng.choice([None, SIGN_IN_SOURCE, SIGN_IN_SOURCE, f"site{n}"]))
        for n, start in enumerate(start_times)
    )
    expected = {}
    for (prev_start, _, prev_source), (start, key, source) in zip(
        [(parse_utc("2020-01-01"), "", None), *session_rows], session_rows
    ):
        can_inherit = prev_source != SIGN_IN_SOURCE and start - prev_start < timedelta(
            minutes=31
        )
        expected[key] = (
            source if source != SIGN_IN_SOURCE else prev_source if can_inherit else None
        ) or "(direct)"
    df = create_local_table(
        spark,
        session_rows,
        "session_start_at timestamp, session_key string, source string",
    )
    df = df.selectExpr(
        "*", "'crawler' AS user_pseudo_id", "source AS medium", "source AS campaign"
    )
    assert (
        collect_by_key(
            sessions.reattribute_phantom_sessions(df, windows_per_slice=2),
            "session_key",
            "source",
        )
        == expected
    )


def test_purchase_bridge_keeps_earliest_hit_per_order(spark):
    guid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    hits = [
        make_hit(
            "b", 1, "2026-01-01T10:00", "purchase", transaction_id=f" {guid.upper()} "
        ),
        make_hit("a", 1, "2026-01-01T11:00", "purchase", transaction_id=guid),
        make_hit("a", 1, "2026-01-01T10:00", "purchase", transaction_id="7"),
        make_hit(
            None,
            1,
            "2026-01-01T10:00",
            "purchase",
            transaction_id="8",
            columns={"ecommerce": {"transaction_id": "7"}},
        ),
        make_hit("a", 1, "2026-01-01T10:00", "purchase", transaction_id="9\n"),
        make_hit("a", 1, "2026-01-01T10:00", "page_view", transaction_id="10"),
    ]
    bridge = sessions.purchase_bridge(make_flat_hits(spark, hits))
    assert collect_by_key(bridge, "order_key", "session_key") == {
        guid: "b.1",
        "woo-7": None,
    }


def test_traffic_report_deduplicates_purchase_events(spark):
    def make_purchase(transaction_id: str, revenue: float) -> dict:
        ecommerce = {"transaction_id": transaction_id, "purchase_revenue": revenue}
        return make_hit(
            "a", 2, "2026-11-09T10:06", "purchase", columns={"ecommerce": ecommerce}
        )

    landing_hits = [
        make_hit("a", 1, "2026-11-09T10:00", medium="email", source="x"),
        make_hit("a", 2, "2026-11-09T10:05", source=SIGN_IN_SOURCE),
    ]
    hits = make_flat_hits(
        spark,
        [
            *landing_hits,
            make_purchase("1", 70.0),
            make_purchase("1", 70.0),
            make_purchase("2", 5.0),
            make_purchase("(other)", 9.0),
        ],
    )
    traffic = traffic_report(sessions.web_sessions(hits), hits, DEFAULTS)
    report = collect_by_key(traffic, "group_key", "sessions users purchases revenue")
    assert len(report) == 4 + 28 + 7
    assert (
        report["yesterday"]
        == report["last_7"]
        == report["2026-11-09"]
        == report["Email"]
        == (1, 1, 2, 75.0)
    )
    assert report["week_ago"] == (0, 0, 0, 0.0)


def test_refresh_preserves_sessions_spanning_midnight_and_ignores_late_hits(
    spark, store
):
    hits = [
        make_hit("old", 1, "2026-03-01T10:00"),
        make_hit("old", 1, "2026-03-10T10:00"),
        make_hit("midnight", 1, "2026-03-07T23:59"),
        make_hit("midnight", 1, "2026-03-08T00:01"),
        make_hit("growing", 1, "2026-03-09T10:00"),
        make_hit("growing", 1, "2026-03-09T11:00", shard="20260310"),
        make_hit("too late", 1, "2026-03-02T10:00", shard="20260310"),
        make_hit("today", 1, "2026-03-11T10:00"),
    ]
    lookback.refresh_sessions(
        store,
        make_landing_df(spark, "web_hits", hits),
        make_settings_as_of("2026-03-10"),
    )
    initial_folders = set(store.current(lookback.SESSIONS_TABLE).folders)
    for _ in range(2):
        lookback.refresh_sessions(
            store,
            make_landing_df(spark, "web_hits", hits),
            make_settings_as_of("2026-03-11"),
        )
        page_views = collect_by_key(
            store.read(lookback.SESSIONS_TABLE), "user_pseudo_id", "page_views"
        )
        assert page_views == {"old": 1, "midnight": 2, "growing": 2}
    rewritten_folders = initial_folders - set(
        store.current(lookback.SESSIONS_TABLE).folders
    )
    assert [folder.split("/")[1] for folder in rewritten_folders] == [
        "session_date=2026-03-09"
    ]


def test_merge_bridge_never_overwrites_stored_attribution(spark, store):
    hits = [
        make_hit("first seen", 1, "2026-03-09T12:00", "purchase", transaction_id="1"),
        make_hit(
            "earlier",
            1,
            "2026-03-09T11:00",
            "purchase",
            shard="20260310",
            transaction_id="1",
        ),
        make_hit("new", 1, "2026-03-10T11:00", "purchase", transaction_id="2"),
    ]
    for run_date in ("2026-03-10", "2026-03-11", "2026-03-11", "2026-03-12"):
        lookback.merge_bridge(
            store,
            make_landing_df(spark, "web_hits", hits),
            make_settings_as_of(run_date),
        )
    assert collect_by_key(
        store.read(lookback.BRIDGE_TABLE), "order_key", "session_key stored_on"
    ) == {
        "woo-1": ("first seen.1", day("2026-03-10")),
        "woo-2": ("new.1", day("2026-03-11")),
    }
