"""Tests for staging and audits on intentionally malformed or unexpectedly nested JSON. All payloads are synthetic."""

from __future__ import annotations

import json

from seatledger.audits.second_opinion import compute_payment_control_totals
from seatledger.audits.sources import unreadable_payloads
from seatledger.settings import DEFAULTS
from seatledger.staging.payments import (
    clean_objects,
    build_sanitized_payloads,
    stage_transactions,
)
from seatledger.staging.shop import stage_entity
from tests.rows import make_charge, make_landing_df, collect_by_key, record


def test_malformed_shop_payloads_and_mistyped_fields_become_null(spark):
    payloads = {
        "trailing": '{"totalCents":7}] junk',
        "not a number": '{"totalCents":9,"x":NaN}',
        "nested": '{"totalCents":100,"status":{"a":1},"billingCity":["x"]}',
        "brackets": '{"totalCents":[1],"status":"{q}","billingCity":"[\\"x\\"]"}',
        "escaped": '{"status":"\\u007Bq","billingCity":{}}',
    }
    log_df = make_landing_df(
        spark,
        "shop_log",
        [
            {**record("orders", k, "2026-11-09"), "payload": v}
            for k, v in payloads.items()
        ],
    )
    assert collect_by_key(
        stage_entity(log_df, "orders"), "order_key", "total status billing_city"
    ) == {
        "trailing": (None, None, None),
        "not a number": (None, None, None),
        "nested": (1.0, None, None),
        "brackets": (None, "{q}", '["x"]'),
        "escaped": (None, "{q", None),
    }
    assert {
        row.record_key for row in unreadable_payloads(log_df, DEFAULTS).collect()
    } == {"trailing", "not a number"}


def test_malformed_payment_bodies_become_null_and_mistyped_fields_are_dropped(spark):
    metadata = {"order_id": "1", "Type": "{gift}", "EventKey": {"name": "A. Nobody"}}
    valid_row, trailing_data_row, nan_row = (
        make_charge(name, 100, 3, metadata, {"currency": ["x"]}) for name in "abc"
    )
    trailing_data_row["body"] += "}] junk"
    nan_row["body"] = nan_row["body"][:-1] + ',"x":NaN}'
    unmatched_bracket_row = {
        **trailing_data_row,
        "object_id": "txn_d",
        "body": '{"id":"t1","amount":100}] junk',
    }
    objects_df = make_landing_df(
        spark,
        "payment_objects",
        [valid_row, trailing_data_row, nan_row, unmatched_bracket_row],
    )

    payloads = collect_by_key(
        build_sanitized_payloads(clean_objects(objects_df)), "object_id", "payload"
    )
    source = json.loads(payloads.pop("txn_a"))["source"]
    assert (
        source["metadata"] == {"order_id": "1", "Type": "{gift}"}
        and "currency" not in source
    )
    assert set(payloads.values()) == {None}
    assert collect_by_key(
        stage_transactions(clean_objects(objects_df)), "txn_id", "amount"
    ) == {"txn_a": 1.0, **payloads}
    assert collect_by_key(
        compute_payment_control_totals(objects_df), "order_ref", "charges"
    ) == {"1": 1}
