"""Control totals for each order's charges, refunds and fees, computed only from raw payment processor objects.

These totals independently validate order matching and line economics, so this module deliberately has its own
payload parsing and imports nothing from staging or the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate

_BODY_SCHEMA = "struct<type: string, fee: string, source: string>"
_SOURCE_SCHEMA = """
    id string, object string, status string, amount string, amount_refunded string, charge string, metadata string"""


def compute_payment_control_totals(payment_objects: DataFrame) -> DataFrame:
    """Aggregate successful charges by each order number and archive order ID in their metadata."""
    transactions = _get_latest_transactions(payment_objects)
    is_refund = "type IN ('refund', 'payment_refund') AND source.object = 'refund'"
    refunded_charge_id = (
        "coalesce(get_json_object(source.charge, '$.id'), source.charge)"
    )
    # Link each transaction to its source and, for refunds, to the refunded charge as well.
    charge_refs = transactions.selectExpr(
        "*",
        f"stack(2, source_id, false, IF({is_refund}, {refunded_charge_id}, NULL), true) AS (charge_id, as_refund)",
    )
    is_charge = "NOT as_refund AND source.object = 'charge'"
    charges = aggregate(
        charge_refs.filter("charge_id IS NOT NULL"),
        ["charge_id"],
        f"min_by(source, IF({is_charge}, struct(created, object_id), NULL)) AS charge",
        "sum(fee) AS fees",
        "sum(IF(as_refund, fee, 0)) AS refund_fee",
    )
    order_refs_expr = """stack(2, 'order_number', get_json_object(charge.metadata, '$.OrderNumber'),
        'legacy_id', get_json_object(charge.metadata, '$.order_id')) AS (ref_kind, order_ref)"""
    order_charges = charges.filter("charge.status = 'succeeded'").selectExpr(
        "*", order_refs_expr
    )
    amounts_in_cents = {
        "charged": "try_cast(charge.amount AS BIGINT)",
        "refunded": "try_cast(charge.amount_refunded AS BIGINT)",
        "fees": "fees",
        "refund_fee": "refund_fee",
    }
    return aggregate(
        order_charges.filter("order_ref IS NOT NULL"),
        ["ref_kind", "order_ref"],
        "count(*) AS charges",
        *(
            f"coalesce(sum({expr}), 0) / 100 AS {name}"
            for name, expr in amounts_in_cents.items()
        ),
    )


def _get_latest_transactions(payment_objects: DataFrame) -> DataFrame:
    # Wrap each body in a JSON envelope with a trailing checksum. The body is valid only if parsing reaches the checksum.
    envelope = """concat('{"body":', body, ',"checksum":', crc32(body), '}')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = payment_objects.filter("entity = 'balance_transactions'").selectExpr(
        "*",
        f"explode(array(from_json({envelope}, 'body {_BODY_SCHEMA}, checksum bigint', {strict_options}))) AS read",
    )
    fields_expr = "inline(array(IF(read.checksum = crc32(body), read.body, NULL))) AS (type, fee, source_text)"
    payloads = parsed.selectExpr("object_id", "created", "fetched_at", fields_expr)
    versions = payloads.selectExpr(
        "*",
        f"explode(array(from_json(IF(startswith(source_text, '{{'), source_text, NULL), '{_SOURCE_SCHEMA}'))) AS source",
    )
    record_expr = """struct(created, type, try_cast(fee AS BIGINT) AS fee, source,
        IF(source IS NULL, source_text, source.id) AS source_id)"""
    latest = aggregate(
        versions,
        ["object_id"],
        f"max_by({record_expr}, struct(created, fetched_at)) AS fetch",
    )
    return latest.select("object_id", "fetch.*")
