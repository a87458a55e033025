"""Builders for small landing tables. All names, addresses and IDs in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.plans.lineage import derive_tables
from seatledger.runtime import run_concurrently
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.landed import SCHEMAS

_id_counter = itertools.count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def write_landing_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every landing table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def make_landing_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named landing table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def fetch(rows: DataFrame) -> list[Row]:
    """Collect all rows, with timestamps in UTC regardless of the system time zone."""
    return [Row(**row) for row in rows.toArrow().to_pylist()]


def build(
    spark: SparkSession, data_dir: str, *table_names: str, settings: Settings = DEFAULTS
) -> dict[str, list[Row]]:
    tables = derive_tables(spark, data_dir, *table_names, settings=settings)
    return dict(zip(table_names, run_concurrently(spark, fetch, tables), strict=True))


def collect_by_key(
    rows: DataFrame | Iterable[Row], key: str, value_columns: str
) -> dict:
    """Collect rows into a dict mapping key columns to value columns. Multiple space-separated columns form a tuple."""

    def get_values(row: Row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values[0] if len(values) == 1 else values

    rows = fetch(rows) if isinstance(rows, DataFrame) else list(rows)
    result = {get_values(row, key): get_values(row, value_columns) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def record(
    entity: str, key: str, updated="2026-07-01T12:00:00", loaded=None, **payload_fields
) -> dict:
    """Build a row of the shop's change log."""
    return {
        "entity": entity,
        "record_key": key,
        "updated_at": parse_utc(updated),
        "loaded_at": parse_utc(loaded or updated),
        "run_id": "test",
        "payload": json.dumps(payload_fields),
    }


def make_shop_order(
    key: str, cents: int | None, when="2026-07-01T16:00:00Z", **overrides
) -> dict:
    defaults = {
        "source": "webapp",
        "status": "Paid",
        "createdAt": when,
        "paidAt": when,
        "totalCents": cents,
    }
    return record("orders", key, **{**defaults, **overrides})


def make_shop_item(key: str, order_key: str, cents: int | None, **overrides) -> dict:
    defaults = {
        "orderKey": order_key,
        "itemType": "ticket",
        "quantity": 1,
        "lineTotalCents": cents,
        "status": "Paid",
    }
    return record("order_items", key, **{**defaults, **overrides})


def make_archive_order(
    order_id: int, total: float | None, when="2025-03-01T16:00:00", **columns
) -> dict:
    timestamps = dict.fromkeys(
        ("date_created_gmt", "date_paid_gmt", "date_updated_gmt"), parse_utc(when)
    )
    defaults = {"status": "completed", "customer_id": 0, "parent_id": 0}
    return {"order_id": order_id, "total": total, **defaults, **timestamps, **columns}


def make_archive_line(
    line_id: int,
    order_id: int,
    total: float | None,
    quantity=1,
    product_id=1,
    subtotal=None,
) -> dict:
    amounts = {"quantity": quantity, "total": total, "subtotal": subtotal}
    return {
        "line_id": line_id,
        "order_id": order_id,
        "product_id": product_id,
        **amounts,
    }


def make_post(post_id: int, post_type: str, **columns) -> dict:
    return {"post_id": post_id, "post_type": post_type, "status": "publish", **columns}


def make_payment(
    entity: str, object_id: str, body, when="2026-07-01T16:00:00", fetched=None
) -> dict:
    return {
        "entity": entity,
        "object_id": object_id,
        "created": int(parse_utc(when).timestamp()),
        "fetched_at": (
            parse_utc(fetched) if fetched else parse_utc(when) + timedelta(hours=1)
        ),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def make_transaction(
    txn_id: str,
    txn_type: str,
    cents: int,
    fee: int | None,
    source,
    category=None,
    **timestamps,
) -> dict:
    body = {
        "id": txn_id,
        "type": txn_type,
        "reporting_category": category,
        "amount": cents,
        "fee": fee,
    }
    return make_payment(
        "balance_transactions", txn_id, {**body, "source": source}, **timestamps
    )


def make_charge(
    name: str, cents: int, fee: int | None, metadata=None, extra=None, **timestamps
) -> dict:
    """Build the balance transaction ``txn_<name>`` for the charge ``ch_<name>``."""
    source = {
        "id": f"ch_{name}",
        "object": "charge",
        "status": "succeeded",
        "amount": cents,
        "metadata": metadata,
    }
    return make_transaction(
        f"txn_{name}",
        "charge",
        cents,
        fee,
        {**source, **(extra or {})},
        "charge",
        **timestamps,
    )


def make_refund(name: str, cents: int, txn_type="refund", fee=0, **timestamps) -> dict:
    """Build a refund or refund failure transaction for the charge ``ch_<name>``."""
    source = {"id": f"re_{name}", "object": "refund", "charge": f"ch_{name}"}
    amount = cents if txn_type == "refund_failure" else -cents
    return make_transaction(
        f"txn_{name}_{txn_type}", txn_type, amount, fee, source, "refund", **timestamps
    )


def make_dispute(
    name: str, cents: int, category="dispute", fee=0, **timestamps
) -> dict:
    """Build a dispute or dispute reversal transaction for the charge ``ch_<name>``."""
    source = {"id": f"dp_{name}", "object": "dispute", "charge": {"id": f"ch_{name}"}}
    amount = -cents if category == "dispute" else cents
    return make_transaction(
        f"txn_{name}_{category}",
        "adjustment",
        amount,
        fee,
        source,
        category,
        **timestamps,
    )


def make_hit(
    visitor_id,
    session_id,
    when: str,
    name="page_view",
    shard=None,
    columns=None,
    **event_params,
) -> dict:
    """Build a web analytics hit. ``shard`` defaults to the event date; ``columns`` sets nested columns."""
    param_entries = [
        {"key": key, "value": {"string_value": value}}
        for key, value in event_params.items()
    ]
    return {
        "user_pseudo_id": visitor_id,
        "shard": shard or f"{parse_utc(when):%Y%m%d}",
        "event_date": f"{parse_utc(when):%Y%m%d}",
        "event_timestamp": (parse_utc(when) - parse_utc("1970-01-01"))
        // timedelta(microseconds=1),
        "event_name": name,
        "event_params": [
            {"key": "ga_session_id", "value": {"int_value": session_id}},
            *param_entries,
        ],
        **(columns or {}),
    }


def make_area(
    key: str, kind: str, latitude: float, longitude: float, miles: float, **columns
) -> dict:
    geometry = {"latitude": latitude, "longitude": longitude, "radius_miles": miles}
    return {"area_key": key, "area_name": key, "kind": kind, **geometry, **columns}


def make_listing(run_date: str, latitude, longitude, key=None, **columns) -> dict:
    fetch_id = next(_id_counter)
    location = {
        "latitude": latitude,
        "longitude": longitude,
        "city": "Elm",
        "state": "ZZ",
    }
    return {
        "fetch_id": fetch_id,
        "run_date": day(run_date),
        "listing_key": key or f"k{fetch_id}",
        **location,
        **columns,
    }


def make_ad_row(report: str, campaign_id: int, report_date: str, **columns) -> dict:
    return {
        "report": report,
        "campaign_id": campaign_id,
        "report_date": day(report_date),
        **columns,
    }
