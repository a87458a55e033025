"""Pure-Python reference implementation of payment sanitization, which prunes parsed JSON to the allowed fields."""

from __future__ import annotations

import hashlib
import json
import re

COMMON_FIELDS = "id object amount created currency"
ALLOWED_FIELDS = {
    "balance_transaction": f"{COMMON_FIELDS} type reporting_category available_on fee net fee_details source",
    "charge": f"{COMMON_FIELDS} amount_captured amount_refunded status paid refunded disputed payment_intent metadata"
    " order_ref customer_hash",
    "refund": f"{COMMON_FIELDS} status reason charge payment_intent metadata",
    "dispute": f"{COMMON_FIELDS} status reason charge payment_intent",
    "payout": f"{COMMON_FIELDS} arrival_date status type method",
    "fee_details": "type amount",
    "metadata": "CheckoutSessionKey OrderNumber EventKey TicketCount AdHocChargeGuid Type order_id",
}


def sanitize_json(entity: str, body: str) -> str | None:
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    pruned = _prune_fields(parsed, entity.removesuffix("s"))
    return json.dumps(pruned, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _prune_fields(parent: dict, object_type: str) -> dict:
    fields = {
        name: _sanitize_field(parent, name)
        for name in ALLOWED_FIELDS.get(object_type, "id object").split()
    }
    return {name: value for name, value in fields.items() if value is not None}


def _sanitize_field(parent: dict, name: str):
    match name, parent.get(name):
        case "source", dict(source):
            return _prune_fields(source, source.get("object"))
        case "charge" | "payment_intent", dict(expanded):
            return expanded.get("id")
        case "fee_details", entries:
            return [_prune_fields(entry, name) for entry in entries or []]
        case "metadata", entries:
            return {
                key: str(value)
                for key, value in _prune_fields(entries or {}, name).items()
                if "@" not in str(value)
            }
        case "order_ref", _:
            return next(
                iter(re.findall("Order #?([0-9]+)", parent.get("description") or "")),
                None,
            )
        case "customer_hash", _:
            merged_fields = (
                (parent.get("metadata") or {})
                | parent
                | (parent.get("billing_details") or {})
            )
            email_keys = ("email", "receipt_email", "customer_email", "Customer Email")
            emails = (
                (merged_fields.get(key) or "").strip().lower() for key in email_keys
            )
            return next(
                (
                    hashlib.sha256(email.encode()).hexdigest()
                    for email in emails
                    if email
                ),
                None,
            )
        case _, value:
            return value
