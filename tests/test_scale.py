"""Tests for the query plan properties needed to scale to large and skewed data."""

from __future__ import annotations

import re
from contextlib import contextmanager
from itertools import takewhile

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from seatledger.models import economics, sessions
from seatledger.operators.prefixes import find_candidate_pairs
from seatledger.operators.ranking import first_per_key, top_n_rows
from seatledger.operators.relational import aggregate, join_skewed, apply_bloom_filter
from seatledger.plans.lineage import (
    derive_table,
    derive_tables,
    build_derived_definitions,
)
from seatledger.plans.warehouse import (
    SharedInput,
    TableBuildFailed,
    Warehouse,
    table,
    view,
)
from seatledger.runtime import run_concurrently
from seatledger.settings import DEFAULTS
from seatledger.sources.landed import SCHEMAS
from seatledger.staging.payments import build_sanitized_payloads
from seatledger.streaming.lookback import recent_sessions
from tests.expected import assert_same_rows, run_reference_sql

# Makes Spark treat small tables as it would large ones: auto-broadcast is disabled and skewed partitions are split.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_paths(df: DataFrame) -> list[list[str]]:
    """Return the operators on each leaf-to-root path of the physical plan, starting with the leaf."""

    def collect_paths(node) -> list[list[str]]:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        child_paths = [path for child in children for path in collect_paths(child)] or [
            []
        ]
        return [[*path, node.simpleString(100)] for path in child_paths]

    return collect_paths(df._jdf.queryExecution().executedPlan().initialPlan())


@contextmanager
def configured(spark, settings: dict[str, str]):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "sha1(string(id)) AS text", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def hot_data(small_data, tmp_path) -> str:
    """Copy the sample tables, skewing a third of the hits, charges, transfers, lines and orders onto one key each."""
    root_order = f"(SELECT min(order_id) FROM '{small_data}/legacy_orders.parquet' WHERE status = 'completed' AND total > 0)"
    is_transfer = f"hash(order_id) % 3 = 0 AND order_id != {root_order}"
    same_group_args = """'"(metroKey|category)":[^,]*', '"\\1":"same"', 'g'"""
    replacements = {
        "web_hits": "if(hash(user_pseudo_id) % 3 = 0, 'crawler', user_pseudo_id) AS user_pseudo_id",
        "payment_objects": "if(hash(object_id) % 3 = 0, regexp_replace(body, 'ch_\\w+', 'ch_hot'), body) AS body",
        "shop_log": f"if(entity = 'events', regexp_replace(payload, {same_group_args}), payload) AS payload",
        "legacy_lines": f"if(hash(line_id) % 3 = 0, {root_order}, order_id) AS order_id",
        "legacy_orders": f"""if({is_transfer}, 0, total) AS total, if({is_transfer}, {root_order}, parent_id) AS parent_id,
            if(hash(order_id) % 3 = 1, 7, customer_id) AS customer_id""",
    }
    for table in SCHEMAS:
        columns = f"* REPLACE ({replacements[table]})" if table in replacements else "*"
        duckdb.execute(
            f"COPY (SELECT {columns} FROM '{small_data}/{table}.parquet') TO '{tmp_path}/{table}.parquet'"
        )
    return str(tmp_path)


def test_results_match_reference_when_hot_keys_are_split(spark, hot_data):
    table_names = (
        "seat_transfers",
        "ticket_bookings",
        "customer_lifetime",
        "daily_kpis",
        "event_peer_benchmarks",
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        results = run_concurrently(
            spark, lambda df: df.toArrow(), derive_tables(spark, hot_data, *table_names)
        )
    for name, result in zip(table_names, results, strict=True):
        expected = run_reference_sql(name, hot_data)
        assert_same_rows(result.select(expected.column_names), expected)


def test_plans_have_no_nested_loop_joins_and_only_circle_cover_uses_python(
    spark, tiny_data, monkeypatch
):
    plans, original_write = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans += [
            get_physical_plan(df)
            for df in derive_tables(spark, tiny_data, *build_derived_definitions())
        ]
    assert len(plans) > len(build_derived_definitions())
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        ), plan
        assert all(
            "choose_circles" in line for line in plan.splitlines() if "InArrow" in line
        ), plan
        # Only the list of dates with spend data is broadcast regardless of size.
        assert all(
            "snapshot_date" in line
            for line in plan.splitlines()
            if "BroadcastHashJoin" in line
        ), plan


def test_shared_table_is_pruned_to_columns_declared_by_consumers(spark):
    lineage = {
        "wide": table(
            lambda: spark.range(3).selectExpr("id AS a", "id AS b", "id AS c")
        ),
        "of_a": view(lambda df: df, "wide").reading(wide="a"),
        "of_b": view(lambda df: df, "wide").reading(wide="b"),
        "of_all": view(lambda df: df, "wide"),
        "mistaken": view(lambda df: df.select("b"), "wide").reading(wide="a"),
    }

    def get_stored_columns(*targets: str) -> list[str]:
        first_df, *_ = Warehouse(spark, lineage, targets).tables(*targets)
        return spark.read.parquet(*first_df.inputFiles()).columns

    assert get_stored_columns("of_a", "of_b") == ["a", "b"]
    assert (
        get_stored_columns("of_a", "of_all")
        == get_stored_columns("of_a", "wide")
        == ["a", "b", "c"]
    )
    with pytest.raises(TableBuildFailed, match="mistaken"):
        get_stored_columns("mistaken", "of_b")


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, skewed):
    with configured(spark, LARGE_SCALE_CONFIG):
        joined = join_skewed(
            skewed, aggregate(skewed, ["key"], "count(*) AS size"), "key"
        )
        summary = aggregate(joined, [], "count(*)", "max(size)", "max(length(text))")
        assert summary.collect() == [(90_000, 30_000, 40)]
        assert "skew=true" in get_physical_plan(summary)


def test_hot_key_is_partially_deduplicated_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(skewed, ["key"], "id DESC")
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_keys_with_common_prefix_are_sorted_by_hash_first(spark, tiny_data):
    tables = [
        derive_table(spark, tiny_data, name)
        for name in ("search_statements", "payment_transactions")
    ]
    for df in (
        *tables,
        build_sanitized_payloads(derive_table(spark, tiny_data, "clean_payments")),
    ):
        pre_shuffle_plan = get_physical_plan(df).partition("Exchange")[2]
        assert re.search(r"WindowGroupLimit \[_w0#\d+L, .*Partial", pre_shuffle_plan)


def test_hit_parameters_and_spend_cells_are_parsed_once(spark, tiny_data):
    hits_plan, spend_plan = (
        get_physical_plan(derive_table(spark, tiny_data, name))
        for name in ("hits", "spend_records")
    )
    assert [
        hits_plan.count(f", {key}) as int")
        for key in ("source", "medium", "campaign", "session_engaged")
    ] == [1] * 4
    assert spend_plan.count("[^0-9.,()-]") == 3 and spend_plan.count("$3/$1/$2") == 1


def test_top_n_rows_avoids_full_sort(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(top_n_rows(skewed, "text", 5))


def test_sessions_are_partitioned_by_visitor_and_time_slice(spark, tiny_data):
    assert re.search(
        r"hashpartitioning\(user_pseudo_id#\d+, slice#",
        get_physical_plan(derive_table(spark, tiny_data, "web_sessions")),
    )


def test_refresh_applies_bloom_filter_to_stored_keys_before_shuffle(spark, tiny_data):
    history = spark.range(100_000).selectExpr(
        "string(id) AS session_key", "DATE '2026-01-01' AS session_date"
    )
    candidate_keys = {
        row.session_key
        for row in apply_bloom_filter(
            history, history.limit(500), "session_key", 256
        ).collect()
    }
    assert set(map(str, range(500))) <= candidate_keys and len(candidate_keys) < 1000
    with configured(spark, LARGE_SCALE_CONFIG):
        refreshed = recent_sessions(
            derive_table(spark, tiny_data, "web_hits"), history, DEFAULTS
        )
        [history_path] = [
            path
            for path in get_operator_paths(refreshed)
            if path[0].startswith("Range")
        ]
    assert any(
        "_filter_word" in op and "Join" in op
        for op in takewhile(lambda s: "Exchange" not in s, history_path)
    )


def test_line_deductions_shuffles_legacy_lines_once(spark, tiny_data):
    inputs = map(
        SharedInput,
        ("unified_order_items", "paid_orders", "order_payment_totals", "shop_tickets"),
    )
    tables = derive_tables(spark, tiny_data, *inputs)
    with configured(spark, LARGE_SCALE_CONFIG):
        paths = get_operator_paths(economics.line_deductions(*tables))
    [null_ticket_path] = [
        path for path in paths if any("isnull(ticket_key" in op for op in path)
    ]
    assert sum(op.startswith("Exchange") for op in null_ticket_path) == 1


def test_patterns_with_common_prefix_or_leading_wildcard_avoid_cross_join(spark):
    names = spark.range(1000, 1300).selectExpr(
        "concat('Promo-town', id, ' summer') AS name"
    )
    prefix_expr = "element_at(array('Promo_', 'Promo%', '%'), int(id % 3 + 1))"
    patterns = spark.range(1000, 1300).selectExpr(
        f"concat({prefix_expr}, 'town', id) AS pattern"
    )
    assert find_candidate_pairs(names, "name", patterns, "pattern").count() == 300


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_data):
    web_hits, hits, instructors = derive_tables(
        spark, tiny_data, "web_hits", "hits", "unified_instructors"
    )
    stored_sessions = spark.sql(
        "SELECT 'k' AS session_key, DATE '2026-01-01' AS session_date"
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        refresh_plan = get_physical_plan(
            recent_sessions(web_hits, stored_sessions, DEFAULTS)
        )
        bridge_plan = get_physical_plan(sessions.purchase_bridge(hits))
        instructors_plan = get_physical_plan(instructors)
    assert (
        "GreaterThanOrEqual(shard,20261106)" in refresh_plan
        and "LessThanOrEqual(shard,20261109)" in refresh_plan
    )
    assert (
        "EqualTo(event_name,purchase)" in bridge_plan
        and "session_traffic_source" not in bridge_plan
    )
    assert (
        "EqualTo(entity,instructors)" in instructors_plan
        and "email" not in instructors_plan
    )
