"""Tests comparing every named query with its reference SQL or an independent implementation on the sample data."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pytest

from seatledger.queries.index import discover_queries
from seatledger.queries.statements import read_statements
from tests.expected import assert_same_rows, run_reference_sql
from tests.plain_cleaner import sanitize_json
from tests.plain_coverage import reference_coverage_replay

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if name in read_statements()]
RUN_DAYS = [date(2026, 11, day) for day in (8, 9, 10)]


def shards(as_of: date, lookback_days: int) -> dict[str, str]:
    return {
        "web_hits": f"shard >= '{as_of - timedelta(lookback_days):%Y%m%d}' AND shard < '{as_of:%Y%m%d}'"
    }


def check_sanitize_payments(result: pa.Table, data_dir: str) -> None:
    payment_objects = run_reference_sql("current_payment_objects", data_dir).to_pylist()
    expected = [
        {**row, "payload": sanitize_json(row["entity"], row["body"])}
        for row in payment_objects
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def check_refresh_sessions(result: pa.Table, data_dir: str) -> None:
    stored_rows = run_reference_sql(
        "web_sessions", data_dir, {"web_hits": "shard < '20261107'"}
    ).to_pylist()
    for as_of in RUN_DAYS:
        window_start = as_of - timedelta(3)
        finalized_keys = {
            row["session_key"]
            for row in stored_rows
            if (row["session_date"] or date.max) < window_start
        }
        recomputed_rows = run_reference_sql(
            "web_sessions", data_dir, shards(as_of, 4)
        ).to_pylist()
        recent_rows = [
            row
            for row in recomputed_rows
            if (row["session_date"] or date.min) >= window_start
        ]
        incremental_rows = [
            row for row in recent_rows if row["session_key"] not in finalized_keys
        ]
        overwritten_dates = {row["session_date"] for row in incremental_rows}
        stored_rows = [
            row for row in stored_rows if row["session_date"] not in overwritten_dates
        ] + incremental_rows
    assert_same_rows(result, pa.Table.from_pylist(stored_rows, result.schema))


def check_merge_purchase_bridge(result: pa.Table, data_dir: str) -> None:
    rows_by_order_key = {}
    for as_of, lookback_days in [
        (date(2026, 11, 7), 1000),
        *((as_of, 3) for as_of in RUN_DAYS),
    ]:
        for row in run_reference_sql(
            "purchase_bridge", data_dir, shards(as_of, lookback_days)
        ).to_pylist():
            rows_by_order_key.setdefault(row["order_key"], {**row, "stored_on": as_of})
    assert_same_rows(
        result, pa.Table.from_pylist(list(rows_by_order_key.values()), result.schema)
    )


def check_visitor_reach(result: pa.Table, data_dir: str) -> None:
    visitor_ids_by_group = defaultdict(list)
    for row in run_reference_sql("web_sessions", data_dir).to_pylist():
        month = row["session_date"] and row["session_date"].replace(day=1)
        for channel in (row["channel_group"], "All"):
            visitor_ids_by_group[month, channel].append(row["user_pseudo_id"])
    assert result.num_rows == len(visitor_ids_by_group)
    for row in result.to_pylist():
        visitor_ids = visitor_ids_by_group[row["month_start"], row["channel_group"]]
        assert row["sessions"] == len(visitor_ids)
        assert row["visitors"] == pytest.approx(len(set(visitor_ids)), rel=0.05, abs=2)


def check_booking_pace_bands(result: pa.Table, data_dir: str) -> None:
    groups = run_reference_sql("metro_fill_by_day", data_dir).to_pylist()
    sold_by_group = {
        (row["metro_key"], row["days_until_event"]): row["sold"] for row in groups
    }
    assert result.num_rows == len(sold_by_group)
    for row in result.to_pylist():
        values = sold_by_group[row["metro_key"], row["days_until_event"]]
        rank_tolerance = 0.01 * len(values) + 1
        assert row["events"] == len(values)
        for column, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            first_rank = sum(v < row[column] for v in values) + 1
            last_rank = sum(v <= row[column] for v in values)
            assert (
                row[column] in values
                and first_rank - rank_tolerance
                <= quantile * len(values)
                <= last_rank + rank_tolerance
            )


def check_seat_demand_model(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(
        result.drop_columns("predicted_seats"),
        run_reference_sql("demand_model_classes", data_dir),
    )
    assert all(0 <= seats < 100 for seats in result["predicted_seats"].to_pylist())


def check_audit_personal_data(result: pa.Table, data_dir: str) -> None:
    expected = defaultdict(int, {("column_name", "legacy_posts"): 1})
    for target in (
        "stage_shop_orders",
        "stage_payment_transactions",
        "unified_instructors",
    ):
        expected["column_name", target] = 0
    for row in run_reference_sql("current_payment_objects", data_dir).to_pylist():
        expected["landed_payload", row["entity"]] += "@" in row["body"]
        expected["stored_payload", row["entity"]] = 0
    assert {
        (row["scan"], row["target"]): row["findings"] for row in result.to_pylist()
    } == expected


def check_coverage_replay(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(
        result, pa.Table.from_pylist(reference_coverage_replay(data_dir), result.schema)
    )


OTHER_CHECKS = {
    "coverage_replay": check_coverage_replay,
    "sanitize_payments": check_sanitize_payments,
    "refresh_sessions": check_refresh_sessions,
    "merge_purchase_bridge": check_merge_purchase_bridge,
    "visitor_reach": check_visitor_reach,
    "booking_pace_bands": check_booking_pace_bands,
    "seat_demand_model": check_seat_demand_model,
    "audit_personal_data": check_audit_personal_data,
}


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    items = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(
        item.callspec.params["name"] for item in items if hasattr(item, "callspec")
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def test_every_query_is_checked():
    assert sorted(QUERIES) == sorted([*SQL_QUERY_NAMES, *OTHER_CHECKS])


@pytest.mark.parametrize("name", [*OTHER_CHECKS, *SQL_QUERY_NAMES])
def test_query_matches_reference(name, results, data_dir):
    result = results[name].result()
    if name in OTHER_CHECKS:
        OTHER_CHECKS[name](result, data_dir)
        return
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0, "agreeing on an empty result would prove nothing"
    assert_same_rows(result, expected)
