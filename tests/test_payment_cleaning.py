"""Tests for removing PII from payment objects. All names and addresses are synthetic."""

from __future__ import annotations

import json

from seatledger.staging import payments
from tests.plain_cleaner import sanitize_json
from tests.rows import fetch, make_landing_df, collect_by_key, make_payment

CHARGE = {
    "id": "ch_1",
    "object": "charge",
    "amount": 6500,
    "paid": True,
    "description": "SECRET order 1, Order #22, Order 33",
    "billing_details": {"name": "SECRET", "email": " \t"},
    "receipt_email": None,
    "payment_intent": {"id": "pi_1", "shipping": "SECRET"},
    "metadata": {
        "order_id": 22,
        "Type": "SECRET@mail.example",
        "Customer Email": " SECRÉT@mail.example",
        "x": "SECRET",
    },
    "a_member_added_next_year": "SECRET",
}
REFUND = {
    "id": "re_1",
    "object": "refund",
    "charge": CHARGE,
    "description": "Order 5",
    "metadata": None,
}
BODIES = [
    (
        "balance_transactions",
        {
            "id": "t",
            "fee_details": [{"type": "tax", "amount": 1, "note": "SECRET"}],
            "source": CHARGE,
        },
    ),
    ("balance_transactions", {"id": "t", "source": REFUND}),
    ("balance_transactions", {"id": "t", "source": "ch_1", "description": "SECRET"}),
    (
        "balance_transactions",
        {
            "id": "t",
            "source": {"id": "x", "object": "new_kind", "amount": 1, "name": "SECRET"},
        },
    ),
    ("balance_transactions", {}),
    ("refunds", REFUND),
    (
        "disputes",
        {
            "id": "dp_1",
            "charge": "ch_1",
            "evidence": {"name": "SECRET"},
            "metadata": {"Type": "x"},
        },
    ),
    (
        "payouts",
        {
            "id": "po_1",
            "object": "charge",
            "method": "standard",
            "paid": True,
            "destination": "SECRET",
        },
    ),
]


def make_payment_objects(spark, bodies):
    return make_landing_df(
        spark,
        "payment_objects",
        [make_payment(entity, str(n), body) for n, (entity, body) in enumerate(bodies)],
    )


def get_sanitized_payloads(spark, bodies) -> list[str | None]:
    payloads_by_id = collect_by_key(
        payments.build_sanitized_payloads(
            payments.clean_objects(make_payment_objects(spark, bodies))
        ),
        "object_id",
        "payload",
    )
    return [payloads_by_id[str(n)] for n in range(len(bodies))]


def test_keeps_only_allowlisted_fields(spark):
    sanitized_payloads = get_sanitized_payloads(spark, BODIES)
    assert sanitized_payloads == [
        sanitize_json(entity, json.dumps(body)) for entity, body in BODIES
    ]
    assert "SECR" not in "".join(sanitized_payloads)
    assert json.loads(sanitized_payloads[0])["source"]["order_ref"] == "22"


def test_malformed_values_do_not_leak_pii(spark):
    nested_pii = {"email": "SECRET"}
    bodies = [
        (
            "refunds",
            {
                "id": "re",
                "status": nested_pii,
                "reason": [nested_pii],
                "amount": nested_pii,
                "metadata": [nested_pii],
            },
        ),
        (
            "refunds",
            {"id": "re", "charge": {"id": nested_pii}, "payment_intent": [nested_pii]},
        ),
        (
            "balance_transactions",
            {"id": "t", "source": [nested_pii], "fee_details": nested_pii, "fee": "12"},
        ),
        ("refunds", '"SECRET"'),
        ("balance_transactions", '{"id": "t", "name": "SECRET"'),
    ]
    assert get_sanitized_payloads(spark, bodies) == [
        '{"id":"re","metadata":{}}',
        '{"id":"re","metadata":{}}',
        '{"fee":12,"fee_details":[],"id":"t"}',
        None,
        None,
    ]


def test_staging_returns_same_rows_for_raw_and_sanitized_payloads(spark):
    sanitized_bodies = [
        (entity, payload)
        for (entity, _), payload in zip(
            BODIES, get_sanitized_payloads(spark, BODIES), strict=True
        )
    ]
    from_raw_df = payments.stage_transactions(
        payments.clean_objects(make_payment_objects(spark, BODIES))
    )
    from_sanitized_df = payments.stage_transactions(
        payments.clean_objects(
            make_payment_objects(spark, sanitized_bodies), already_clean=True
        )
    )
    assert sorted(fetch(from_sanitized_df)) == sorted(fetch(from_raw_df))
