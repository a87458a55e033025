"""Staging for payment processor objects, with PII removed.

Sanitization uses an allowlist: only the fields listed here are read into columns, so any field the
processor adds later is also dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.pseudonyms import email_hash
from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.functions.text import as_boolean, as_integer, extract_or_null, matches
from seatledger.operators.json_objects import (
    scalar,
    build_string_struct_schema,
    with_parsed_json,
)
from seatledger.operators.ranking import first_per_key, prepend_hash_key

ENTITY_KINDS = {
    "balance_transactions": "balance_transaction",
    "refunds": "refund",
    "disputes": "dispute",
    "payouts": "payout",
}
OBJECT_KEYS = ("entity", "object_id")
LATEST_FETCH_ORDER = "created DESC, fetched_at DESC"

# The allowlist: fields common to all known object kinds, kind-specific fields, and metadata keys.
COMMON_FIELDS = ("id", "object", "amount", "created", "currency")
TRANSACTION_FIELDS = (
    "type",
    "reporting_category",
    "available_on",
    "fee",
    "net",
    "fee_details",
    "source",
)
FIELDS_BY_KIND = {
    "charge": (
        "amount_captured",
        "amount_refunded",
        "status",
        "paid",
        "refunded",
        "disputed",
        "payment_intent",
        "metadata",
        "order_ref",
        "customer_hash",
    ),
    "refund": ("status", "reason", "charge", "payment_intent", "metadata"),
    "dispute": ("status", "reason", "charge", "payment_intent"),
    "payout": ("arrival_date", "status", "type", "method"),
}
METADATA_KEYS = (
    "CheckoutSessionKey",
    "OrderNumber",
    "EventKey",
    "TicketCount",
    "AdHocChargeGuid",
    "Type",
    "order_id",
)

# A charge's PII fields, read only to derive `order_ref` and `customer_hash`.
_PII_FIELDS = ("description", "billing_details", "receipt_email")
_PII_METADATA_KEYS = ("customer_email", "Customer Email")
_FLAT_OBJECT_ARRAY_PATTERN = r"^\[(?:\s*+\{[^{}\[\]]*+\}\s*+,?)*+\]\z"
_ORDER_REF_PATTERN = "Order #?([0-9]+)"

_TXN_FIELDS = sorted(COMMON_FIELDS + TRANSACTION_FIELDS)
_SUBJECT_FIELDS = sorted(set(COMMON_FIELDS).union(*FIELDS_BY_KIND.values()))
_INTEGER_FIELDS = {
    "amount",
    "amount_captured",
    "amount_refunded",
    "arrival_date",
    "available_on",
    "created",
    "fee",
    "net",
}
_BOOLEAN_FIELDS = {"paid", "refunded", "disputed"}
_IS_TRANSACTION = "entity = 'balance_transactions'"


def clean_objects(objects: DataFrame, already_clean: bool = False) -> DataFrame:
    """Parse each fetched object into one column per allowlisted field.

    The ``subject_`` columns describe the charge, refund, dispute or payout: either the object itself or the
    expanded source of a balance transaction. The ``txn_`` columns hold the transaction's own fields. Set
    ``already_clean`` for payloads from ``build_sanitized_payloads``, which contain derived fields instead of PII.
    """
    nested_schemas = {
        "metadata": build_string_struct_schema(METADATA_KEYS + _PII_METADATA_KEYS),
        "billing_details": build_string_struct_schema(["email"]),
    }
    input_fields = [*_SUBJECT_FIELDS, *_PII_FIELDS]
    source_schema = build_string_struct_schema(input_fields, **nested_schemas)
    kind_expr = first_matching_label(
        {kind: f"entity = {literal(entity)}" for entity, kind in ENTITY_KINDS.items()}
    )
    # Parse each body only once, using either the transaction schema or the subject schema.
    parsed = with_parsed_json(
        objects,
        f"IF({_IS_TRANSACTION}, body, NULL)",
        _TXN_FIELDS,
        "txn",
        source=source_schema,
    )
    parsed = with_parsed_json(
        parsed,
        f"IF({_IS_TRANSACTION}, NULL, body)",
        input_fields,
        "other",
        **nested_schemas,
    ).selectExpr(
        "*",
        "coalesce(txn.source, other) AS subject",
        f"IF({_IS_TRANSACTION}, txn.source.object, {kind_expr}) AS kind",
    )

    source_id = "get_json_object(IF(txn IS NOT NULL AND subject IS NULL, body, NULL), '$.source')"
    txn_exprs = {field: _typed_field_expr("txn", field) for field in _TXN_FIELDS}
    txn_exprs |= {
        "fee_details": _fee_details_expr(),
        "source": _null_unless_scalar(source_id, "txn.source"),
    }
    subject_exprs = {
        field: _typed_field_expr("subject", field) for field in _SUBJECT_FIELDS
    } | _reduced_field_exprs(already_clean)
    return parsed.selectExpr(
        *OBJECT_KEYS,
        "created",
        "fetched_at",
        "txn IS NOT NULL AS has_txn",
        "subject IS NOT NULL AS has_subject",
        *(f"{expr} AS txn_{field}" for field, expr in txn_exprs.items()),
        *(
            f"{_null_unless_allowlisted(field, expr)} AS subject_{field}"
            for field, expr in subject_exprs.items()
        ),
    )


def build_sanitized_payloads(sanitized_objects: DataFrame) -> DataFrame:
    """Serialize the latest version of each object as compact JSON with sorted keys and no null fields.

    The payload is null if the original body was not a JSON object.
    """
    txn_exprs = {field: f"txn_{field}" for field in _TXN_FIELDS}
    subject_struct = _named_struct_expr(
        {field: f"subject_{field}" for field in _SUBJECT_FIELDS}
    )
    json_options = "map('ignoreNullFields', 'true')"
    payload = f"""CASE WHEN has_txn AND has_subject THEN to_json({_named_struct_expr(txn_exprs | {"source": subject_struct})}, {json_options})
        WHEN has_txn THEN to_json({_named_struct_expr(txn_exprs)}, {json_options}) WHEN has_subject THEN to_json({subject_struct}, {json_options}) END"""
    latest_objects = first_per_key(
        sanitized_objects, prepend_hash_key(OBJECT_KEYS), LATEST_FETCH_ORDER
    )
    return latest_objects.selectExpr(*OBJECT_KEYS, "created", f"{payload} AS payload")


def stage_transactions(sanitized_objects: DataFrame) -> DataFrame:
    """Return the latest record per transaction from ``stage_transaction_fetches``."""
    return first_per_key(
        stage_transaction_fetches(sanitized_objects),
        prepend_hash_key(["txn_id"]),
        "created_at DESC, fetched_at DESC",
    )


def stage_transaction_fetches(sanitized_objects: DataFrame) -> DataFrame:
    """Return every fetched version of each balance transaction, with dollar amounts and order join keys."""
    return sanitized_objects.filter(_IS_TRANSACTION).selectExpr(
        "object_id AS txn_id",
        "timestamp_seconds(created) AS created_at",
        "fetched_at",
        "txn_type",
        "txn_reporting_category AS reporting_category",
        "txn_amount / 100 AS amount",
        "txn_fee / 100 AS fee",
        "txn_net / 100 AS net",
        "coalesce(subject_id, txn_source) AS source_id",
        "subject_object AS source_object",
        "IF(subject_object = 'charge', subject_id, subject_charge) AS charge_id",
        "lower(subject_metadata.CheckoutSessionKey) AS checkout_session_key",
        "lower(subject_metadata.AdHocChargeGuid) AS adhoc_key",
        "subject_metadata.OrderNumber AS order_number",
        "subject_metadata.order_id AS legacy_order_id",
        "subject_order_ref AS order_ref",
        "subject_customer_hash AS customer_hash",
    )


def stage_refunds(sanitized_objects: DataFrame) -> DataFrame:
    """Return the latest version of each processor refund, with amounts in dollars."""
    return first_per_key(
        sanitized_objects.filter("entity = 'refunds'"),
        ["object_id"],
        LATEST_FETCH_ORDER,
    ).selectExpr(
        "object_id AS refund_id",
        "timestamp_seconds(created) AS created_at",
        "subject_amount / 100 AS amount",
        "subject_currency AS currency",
        "subject_status AS status",
        "subject_reason AS reason",
        "subject_charge AS charge_id",
        "subject_payment_intent AS payment_intent_id",
    )


def _reduced_field_exprs(already_clean: bool) -> dict[str, str]:
    """Build expressions for the subject's filtered metadata, referenced object IDs and PII-derived fields."""
    raw_metadata = {key: f"subject.metadata.{key}" for key in sorted(METADATA_KEYS)}
    sanitized_metadata = {
        key: f"IF(contains({expr}, '@'), NULL, {_null_unless_scalar(expr)})"
        for key, expr in raw_metadata.items()
    }
    field_exprs = {"metadata": _named_struct_expr(sanitized_metadata)}
    for field in ("charge", "payment_intent"):
        expanded_id = (
            f"get_json_object({_null_unless_object(f'subject.{field}')}, '$.id')"
        )
        field_exprs[field] = (
            f"coalesce({_null_unless_scalar(f'subject.{field}')}, {_null_unless_scalar(expanded_id, f'subject.{field}.id')})"
        )
    if not already_clean:
        field_exprs["order_ref"] = extract_or_null(
            "subject.description", _ORDER_REF_PATTERN
        )
        field_exprs["customer_hash"] = email_hash(
            "subject.billing_details.email",
            "subject.receipt_email",
            *(f"subject.metadata.`{key}`" for key in _PII_METADATA_KEYS),
        )
    return field_exprs


def _fee_details_expr() -> str:
    """Build SQL that extracts each fee's amount and type. Arrays of flat objects skip the per-value type checks."""
    parsed = f"from_json(txn.fee_details, 'array<{build_string_struct_schema(['amount', 'type'])}>')"
    fast_path_expr = f"transform({parsed}, entry -> {_named_struct_expr({'amount': as_integer('entry.amount'), 'type': 'entry.type'})})"
    entries = "filter(from_json(txn.fee_details, 'array<variant>'), entry -> startswith(to_json(entry), '{'))"
    amount, fee_type = (
        f"try_variant_get(entry, '$.{field}', 'string')" for field in ("amount", "type")
    )
    fee_struct = _named_struct_expr(
        {
            "amount": as_integer(amount),
            "type": scalar(fee_type, "to_json(entry)", "'$.type'"),
        }
    )
    validated_expr = f"transform({entries}, entry -> {fee_struct})"
    return f"coalesce(IF({matches('txn.fee_details', _FLAT_OBJECT_ARRAY_PATTERN)}, {fast_path_expr}, {validated_expr}), array())"


def _null_unless_allowlisted(field: str, expr: str) -> str:
    if field in ("id", "object"):
        return expr
    allowed_kinds = [
        kind
        for kind, kind_fields in FIELDS_BY_KIND.items()
        if field in COMMON_FIELDS + kind_fields
    ]
    return f"IF({is_in('kind', allowed_kinds)}, {expr}, NULL)"


def _typed_field_expr(parent: str, field: str) -> str:
    expr = f"{parent}.{field}"
    if field in _INTEGER_FIELDS:
        return as_integer(expr)
    return as_boolean(expr) if field in _BOOLEAN_FIELDS else _null_unless_scalar(expr)


def _null_unless_scalar(expr: str, field_path: str | None = None) -> str:
    """Map nested JSON values to null, since they could leak PII through an allowlisted field.

    ``field_path`` is the value's path under ``txn`` or ``subject``. Omit it when ``expr`` is already that path.
    """
    parent, _, path = (field_path or expr).partition(".")
    subject_json_path = f"IF({_IS_TRANSACTION}, '$.source.{path}', '$.{path}')"
    return scalar(
        expr, "body", subject_json_path if parent == "subject" else f"'$.{path}'"
    )


def _null_unless_object(expr: str) -> str:
    return f"IF(startswith({expr}, '{{'), {expr}, NULL)"


def _named_struct_expr(field_exprs: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
        + ")"
    )
