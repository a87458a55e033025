"""Tests that each audit that passes on the sample tables fails when a defect is injected."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seatledger.audits import conservation, integrity, rules, sources
from seatledger.operators.relational import create_local_table
from seatledger.plans.lineage import derive_tables
from seatledger.runtime import run_concurrently, materialize
from seatledger.settings import DEFAULTS
from seatledger.staging.shop import get_latest_records
from tests.rows import make_landing_df, collect_by_key, record

TABLES = """order_item_economics line_deductions flagged_orders order_payment_totals seat_holds archive_lines bookings
    daily_kpis web_sessions event_outcomes booking_curve event_catalog unified_ad_spend ad_spend_allocation
    search_daily_facts shop_log search_rows""".split()


@pytest.fixture(scope="module")
def t(spark, tiny_data) -> dict[str, DataFrame]:
    tables = run_concurrently(
        spark,
        lambda rows: materialize(rows, "audited"),
        derive_tables(spark, tiny_data, *TABLES),
    )
    return dict(zip(TABLES, tables, strict=True))


def altered(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.withColumns(
        {name: expr(sql_expr) for name, sql_expr in columns.items()}
    )


def failures(results_df: DataFrame, column: str = "check_name") -> set[str]:
    return {row[column] for row in rules.failed(results_df).collect()}


def get_failed_checks(violations_df: DataFrame) -> set[str]:
    return {row.check_name for row in violations_df.collect()}


def test_order_reconciliation_detects_inflated_fees_and_discounts(t):
    def get_failed_measures(economics_df: DataFrame) -> set[str]:
        reconciliation_df = conservation.order_money(
            economics_df,
            t["line_deductions"],
            t["flagged_orders"],
            t["order_payment_totals"],
        )
        return failures(reconciliation_df, "measure") - {"realized_total"}

    assert get_failed_measures(t["order_item_economics"]) == set()
    inflated_df = altered(
        t["order_item_economics"],
        processing_fee="processing_fee + 0.02",
        discount="discount + 0.02",
    )
    assert get_failed_measures(inflated_df) == {"fee", "discount"}


@pytest.mark.parametrize("column", ["seats", "realized_revenue", "refunded_amount"])
def test_detects_transfer_imbalance(t, column):
    def get_pass_flags(economics_df: DataFrame) -> set[bool]:
        balance_df = conservation.transfer_balance(
            economics_df, t["seat_holds"], t["archive_lines"], t["line_deductions"]
        )
        return {row.passed for row in balance_df.collect()}

    assert get_pass_flags(t["order_item_economics"]) == {True}
    assert get_pass_flags(
        altered(t["order_item_economics"], **{column: f"{column} + 1"})
    ) == {False}


def test_detects_dropped_unallocated_spend(t):
    allocation_df = t["ad_spend_allocation"]
    spend_df = t["unified_ad_spend"]
    assert not failures(
        conservation.daily_spend_balance(allocation_df, spend_df), "report_date"
    )
    assert failures(
        conservation.daily_spend_balance(
            allocation_df.dropna(subset="event_key"), spend_df
        ),
        "report_date",
    )


def test_detects_duplicate_kpi_rows(t):
    fact_tables = (t["web_sessions"], t["flagged_orders"], t["bookings"])
    assert not failures(conservation.kpi_totals(t["daily_kpis"], *fact_tables))
    assert (
        len(
            failures(
                conservation.kpi_totals(
                    t["daily_kpis"].union(t["daily_kpis"]), *fact_tables
                )
            )
        )
        == 5
    )


def test_detects_event_total_mismatch_and_truncated_booking_curve(t):
    matched_bookings_df = t["bookings"].join(
        t["event_catalog"], "event_key", "left_semi"
    )
    assert not failures(
        conservation.event_totals(t["event_outcomes"], matched_bookings_df)
    )
    assert failures(
        conservation.event_totals(
            altered(t["event_outcomes"], seats_sold="0"), matched_bookings_df
        )
    ) == {"event_seats"}
    assert not failures(
        conservation.curve_closure(
            t["booking_curve"], t["event_catalog"], matched_bookings_df
        )
    )
    truncated_curve_df = t["booking_curve"].filter("days_until_event > 0")
    assert failures(
        conservation.curve_closure(
            truncated_curve_df, t["event_catalog"], matched_bookings_df
        )
    )


def test_reports_row_violations_with_severity(t):
    violations_df = integrity.find_row_violations(
        altered(t["flagged_orders"], net_revenue="-1"),
        altered(
            t["order_item_economics"],
            platform_share="1000",
            processing_fee="-1",
            fee_source="'estimated'",
        ),
        altered(
            t["web_sessions"],
            source="'x.PAY.example'",
            medium="'(none)'",
            is_phantom="true",
        ),
    )
    assert dict(
        violations_df.select("check_name", "severity").distinct().collect()
    ) == {
        "net_outside_gross": "error",
        "shares_off": "error",
        "phantom_left": "error",
        "phantom_inconsistent": "error",
        "fee_implausible": "warn",
        "fee_still_estimated": "warn",
    }


def test_detects_orphaned_bookings_and_orders_in_both_shops(t):
    events_df = t["event_catalog"]
    orders_df = t["flagged_orders"]
    assert "booking_order" not in get_failed_checks(
        integrity.broken_booking_links(t["bookings"], events_df, orders_df)
    )
    orphaned_df = integrity.broken_booking_links(
        t["bookings"], events_df.limit(0), orders_df.limit(0)
    )
    assert {"booking_order", "booking_event"} <= get_failed_checks(orphaned_df)
    shop_orders_df = orders_df.selectExpr(
        "'s' AS order_key",
        "'webapp' AS source",
        "substr(order_key, 5) || ' ' AS legacy_order_id",
    )
    assert (
        integrity.orders_in_both_shops(orders_df, shop_orders_df).count()
        == orders_df.filter("era = 'legacy'").count()
    )


def test_freshness_check_flags_stale_and_empty_sources(t):
    def get_stale_flags(days_later: int, rows: int = 10**6) -> set[bool]:
        source_dfs = (
            t[name].limit(rows) for name in ("web_sessions", "shop_log", "search_rows")
        )
        settings = replace(DEFAULTS, as_of=DEFAULTS.as_of + timedelta(days_later))
        return {
            row.stale
            for row in sources.check_source_freshness(*source_dfs, settings).collect()
        }

    assert (
        get_stale_flags(-10),
        get_stale_flags(10),
        get_stale_flags(-10, rows=0),
    ) == ({False}, {True}, {True})


def test_detects_click_mismatch_across_search_grains(t):
    inflated_df = altered(
        t["search_daily_facts"], clicks="IF(dimension_set = 'totals', 1, 1000)"
    )
    assert failures(sources.search_grains(inflated_df)) == {
        "query_within_total",
        "pages_near_total",
    }


def test_counts_invalid_raw_payloads_and_stale_keys(spark):
    # Synthetic payloads, intentionally malformed for this test.
    payloads = {
        "array": "[]",
        "twice": '"{}"',
        "cut": '{"a":',
        "null": None,
        "fine": "{}",
    }
    log_df = make_landing_df(
        spark,
        "shop_log",
        [
            {**record("orders", k, "2026-11-09"), "payload": v}
            for k, v in payloads.items()
        ],
    )
    stale_df = altered(
        get_latest_records(log_df),
        updated_at="IF(record_key = 'fine', timestamp('2020-01-01'), updated_at)",
    )
    summary_df = sources.summarize_raw_payloads(
        log_df, sources.find_raw_payload_errors(log_df, stale_df, DEFAULTS), DEFAULTS
    )
    assert collect_by_key(
        summary_df, "entity", "not_objects null_payloads stale_keys passed"
    ) == {"orders": (3, 1, 1, False)}


def test_flags_pii_columns(spark):
    df = create_local_table(
        spark,
        [],
        "Buyer_EMail int, gift_card_key int, card_no int, pre_launch int, pre_launch_x int",
    )
    flagged_columns = {
        row.column_name for row in sources.personal_columns(df).collect()
    }
    assert flagged_columns == {"Buyer_EMail", "card_no", "pre_launch"}


def test_rate_check_passes_at_threshold_or_below_min_sample_size(spark):
    groups = {"at": (98, 2), "below": (97, 3), "small": (0, 49)}
    rows = [
        (name, passed)
        for name, (n_passed, n_failed) in groups.items()
        for passed in [True] * n_passed + [None] * n_failed
    ]
    rates_df = rules.check_pass_rates(
        create_local_table(spark, rows, "k string, good boolean"), ["k"], "good", 98, 50
    )
    assert failures(rates_df, "k") == {"below"}
