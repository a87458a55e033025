"""Tests for the scheduled jobs and the CLI, using the smallest sample dataset."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import timedelta

import pytest

from seatledger.__main__ import main
from seatledger.plans import reporting, scheduled
from seatledger.plans.lineage import (
    derive_table,
    derive_tables,
    build_derived_definitions,
    build_lineage,
)
from seatledger.plans.publishing import publish_tables, select_publish_specs
from seatledger.plans.warehouse import view
from seatledger.run import Run, RunFailed, read_run_log
from seatledger.runtime import run_concurrently
from seatledger.settings import DEFAULTS, read_settings
from seatledger.sources.store import TableStore
from tests.expected import assert_same_rows, run_reference_sql
from tests.rows import (
    parse_utc,
    day,
    make_landing_df,
    make_hit,
    collect_by_key,
    write_landing_tables,
    make_shop_order,
)


def command(name: str, data_dir: str, store: TableStore, *args: str) -> int:
    return main(
        [
            name,
            "--data",
            data_dir,
            "--store",
            store.folder.root,
            "--as-of",
            "2026-11-10T12:00",
            *args,
        ]
    )


def unavailable():
    raise OSError("this source is down")


def assert_published_tables_match_sql(store: TableStore, data_dir: str) -> None:
    def assert_table_matches(name: str) -> None:
        expected = run_reference_sql(name, data_dir)
        assert_same_rows(
            store.read(name).selectExpr(*expected.column_names).toArrow(), expected
        )

    run_concurrently(
        store.spark,
        assert_table_matches,
        (*scheduled.DAILY_TABLES, scheduled.UNALLOCATED_SPEND_TABLE),
    )


@pytest.fixture
def built(spark, first_run, tmp_path) -> TableStore:
    """Return a copy of the table store after the first daily run."""
    return TableStore(
        spark, str(shutil.copytree(first_run.folder.root, tmp_path / "copy"))
    )


def test_daily_run_output_matches_reference_sql(first_run, tiny_data):
    assert_published_tables_match_sql(first_run, tiny_data)
    steps = collect_by_key(read_run_log(first_run), "step", "status row_count")
    assert {status for status, _ in steps.values()} <= {"ok", "warning"}
    assert all(count is not None for _, count in steps.values())
    assert all(
        steps[f"audit.{name}.unique_key"] == ("ok", 0)
        for name in scheduled.DAILY_TABLES
    )


def test_rerun_with_unavailable_source_fails_but_preserves_rows(
    spark, built, tiny_data
):
    with pytest.raises(RunFailed) as exc_info, Run("daily", built) as run:
        scheduled.run_daily(
            run, build_lineage(spark, tiny_data) | {"spend_files": view(unavailable)}
        )
    assert [step.step for step in exc_info.value.failures] == ["load.spend"]
    publish_statuses = {
        step.step: step.status for step in run.steps if step.step.startswith("publish.")
    }
    auxiliary_tables = (
        scheduled.ORDER_CHANNELS_TABLE,
        scheduled.PAYMENT_TRANSACTIONS_TABLE,
        scheduled.UNALLOCATED_SPEND_TABLE,
    )
    expected_tables = (
        *scheduled.DAILY_TABLES,
        *scheduled.LOOKUP_TABLES,
        *auxiliary_tables,
    )
    assert publish_statuses == {f"publish.{name}": "ok" for name in expected_tables}
    assert_published_tables_match_sql(built, tiny_data)


def test_next_run_recovers_from_partial_failure(spark, store, tiny_data, monkeypatch):
    remaining_commits = iter(range(10))
    original_commit = store.commit

    def commit_until_limit(*args):
        return (
            unavailable()
            if next(remaining_commits, None) is None
            else original_commit(*args)
        )

    monkeypatch.setattr(store, "commit", commit_until_limit)
    with pytest.raises(RunFailed), Run("daily", store) as run:
        scheduled.run_daily(run, build_lineage(spark, tiny_data))
    assert len(store.tables()) == 10
    assert command("daily", tiny_data, store) == 0
    assert_published_tables_match_sql(store, tiny_data)


def test_later_run_backfills_missed_days(spark, built, tiny_data):
    later_settings = replace(DEFAULTS, as_of=DEFAULTS.as_of + timedelta(days=10))
    new_hits_df = make_landing_df(
        spark,
        "web_hits",
        [
            make_hit(
                "new", 1, "2026-11-12T10:00", "purchase", transaction_id="987654321"
            )
        ],
    )
    web_hits = view(
        derive_table(spark, tiny_data, "web_hits").unionByName, other=new_hits_df
    )
    historical_partitions = {
        folder for folder in built.current("web_sessions").folders if "=2025" in folder
    }
    with Run("daily", built, later_settings) as run:
        definitions = build_lineage(spark, tiny_data, later_settings) | {
            "web_hits": web_hits
        }
        scheduled.run_daily(run, definitions, tables=scheduled.CLICKSTREAM_TABLES)
    assert historical_partitions and historical_partitions < set(
        built.current("web_sessions").folders
    )
    for name in scheduled.CLICKSTREAM_TABLES:
        assert (
            built.read(name).count() == run_reference_sql(name, tiny_data).num_rows + 1
        )
    assert ("audit.feeds.fresh", "warning") in [
        (step.step, step.status) for step in run.steps
    ]


def test_duplicate_key_blocks_publishing_table_and_downstream_tables(
    spark, built, tiny_data
):
    names = (
        "unified_venues",
        "unified_instructors",
        "unified_events",
        "unified_order_items",
        "refund_facts",
    )
    previous_versions = {name: built.current(name) for name in names}
    definitions = build_lineage(spark, tiny_data)
    venues_df = derive_table(spark, tiny_data, "venues")
    with pytest.raises(RunFailed, match="unified_venues"), Run("test", built) as run:
        publish_tables(
            run,
            definitions | {"venues": view(venues_df.union, other=venues_df)},
            select_publish_specs(DEFAULTS, names),
        )
    statuses = {step.step: step.status for step in run.steps}
    assert [statuses[f"publish.{name}"] for name in names] == [
        "failed",
        "ok",
        "held_back",
        "held_back",
        "ok",
    ]
    assert [built.current(name) == previous_versions[name] for name in names] == [
        True,
        False,
        True,
        True,
        False,
    ]


def test_daily_run_ingests_shop_export_and_spend_files(store, tmp_path):
    # The refund and the spend file are synthetic test data.
    refund = {
        "refundKey": "r",
        "amountCents": 1250,
        "updatedAt": "2026-07-01T00:00:00Z",
    }
    files = {
        "export/entity=refunds/1.json": json.dumps({"items": [refund]}),
        "spend/pinterest/June report.csv": "day,campaign,spend,impressions,clicks\n6/1/2026,Brand,$3,0,0",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    source_args = (
        "--shop-export",
        str(tmp_path / "export"),
        "--spend-drop",
        str(tmp_path),
    )
    table_args = ("--tables", "refund_facts", "unified_ad_spend")
    assert (
        command(
            "daily",
            write_landing_tables(tmp_path / "data"),
            store,
            *source_args,
            *table_args,
        )
        == 0
    )
    assert collect_by_key(store.read("refund_facts"), "refund_key", "amount") == {
        "r": 12.5
    }
    assert collect_by_key(store.read("unified_ad_spend"), "campaign_key", "spend") == {
        "brand": 3.0
    }
    assert store.current("daily_kpis") is None


def test_daily_run_audits_through_as_of_date_and_keeps_search_rows_with_hash_collisions(
    spark, store, tmp_path
):
    base_row = {
        "property": "site",
        "dimension_set": "page_query",
        "clicks": 1,
        "fetched_at": parse_utc("2027-03-04"),
    }
    search_rows = [
        {**base_row, "dimension_values": ["2027-03-01", *values]}
        for values in (("/a|b", "c"), ("/a", "b|c"))
    ]
    uncharged_order = make_shop_order("uncharged", 5000, "2027-03-01T16:00:00Z")
    data_dir = write_landing_tables(
        tmp_path / "data", shop_log=[uncharged_order], search_rows=search_rows
    )
    with Run("daily", store, replace(DEFAULTS, as_of=parse_utc("2027-06-01"))) as run:
        scheduled.run_daily(run, build_lineage(spark, data_dir, run.settings))
    assert ("audit.model.coverage_rates", "warning") in [
        (step.step, step.status) for step in run.steps
    ]
    findings_df = spark.read.parquet(store.path("findings/model.coverage_rates"))
    assert collect_by_key(findings_df, "check_name", "period_start")[
        "orders_matched"
    ] == day("2027-01-01")
    assert collect_by_key(store.read("search_daily_facts"), "page", "search_query") == {
        "/a|b": "c",
        "/a": "b|c",
    }


def test_reports_read_published_tables(built, tiny_data):
    for report in reporting.REPORTS:
        assert command("report", tiny_data, built, report) == 0
    statements_by_table = {
        "brief_headline": "morning_brief",
        "brief_alerts": "kpi_alerts",
        "traffic_report": "web_traffic_report",
    }
    for table, statement in statements_by_table.items():
        assert_same_rows(
            built.read(table).toArrow(), run_reference_sql(statement, tiny_data)
        )


def test_failing_pin_warns_unless_configured_as_blocking(built, tiny_data, tmp_path):
    pins_path = tmp_path / "pins.csv"
    settings_path = tmp_path / "settings.toml"
    header = "pin_id,scope,subject,measure,expected,tolerance,event_key,booking_kind,date_from,date_to"
    pins_path.write_text(f"{header}\n1,order,no-such-order,net_seats,1,0,,,,\n")
    settings_path.write_text('blocking_checks = ["pin_verdicts.hold"]\n')
    assert command("pins", tiny_data, built, str(pins_path)) == 0
    assert (
        command(
            "pins", tiny_data, built, str(pins_path), "--settings", str(settings_path)
        )
        == 1
    )


def test_settings_are_read_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "platform_rate = 0.5\nunreliable_dates = [2026-01-01]\n[coverage]\nmin_inventory = 5\n"
    )
    settings = read_settings(str(path))
    assert (settings.platform_rate, settings.unreliable_dates) == (
        0.5,
        (day("2026-01-01"),),
    )
    assert (settings.coverage.min_inventory, settings.curve_days) == (
        5,
        DEFAULTS.curve_days,
    )


def test_query_command_writes_parquet_output(spark, tiny_data, tmp_path):
    assert (
        main(
            [
                "query",
                "inventory_guard",
                "--data",
                tiny_data,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).toArrow(),
        run_reference_sql("inventory_guard", tiny_data),
    )


def test_all_tables_build_from_empty_input(spark, tmp_path):
    names = list(build_derived_definitions())
    counts = run_concurrently(
        spark,
        lambda df: len(df.collect()),
        derive_tables(spark, write_landing_tables(tmp_path), *names),
    )
    assert {
        name: count for name, count in zip(names, counts, strict=True) if count
    } == {
        "ad_account_totals": 2,
        "brief_headline": 10,
        "brief_alerts": 10,
        "brief_channels": 9,
        "brief_trend": 28,
        "traffic_report": 39,
    }


def test_daily_run_succeeds_on_empty_input(store, tmp_path):
    assert command("daily", write_landing_tables(tmp_path / "data"), store) == 0
    assert collect_by_key(
        scheduled.count_published_rows(store), "table_name", "row_count"
    ) == dict.fromkeys(scheduled.DAILY_TABLES, 0)
