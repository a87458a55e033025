"""Data quality audits for source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatledger.audits.rules import check_freshness, repeated_keys
from seatledger.functions.amounts import tally
from seatledger.functions.sql import is_in, literal
from seatledger.functions.text import matches
from seatledger.operators.json_objects import with_parsed_json
from seatledger.operators.relational import (
    aggregate,
    union_with_label,
    merge_metrics_by_key,
    create_local_table,
    union_by_name,
)
from seatledger.settings import Settings
from seatledger.staging.shop import RECORD_KEYS

# Accepted values for the shop's enum fields.
ORDER_STATUSES = (
    "Pending",
    "Paid",
    "Abandoned",
    "Failed",
    "Refunded",
    "Partial Refund",
    "On Hold",
    "Draft",
    "Cancelled",
)
ORDER_SOURCES = ("webapp", "wordpressImport")
ITEM_TYPES = ("ticket", "giftCard", "other")
TICKET_STATUSES = (
    "Held",
    "Pending",
    "Paid",
    "Active",
    "Used",
    "Transferred",
    "Expired",
    "Failed",
    "Refunded",
    "Cancelled",
)
REFUND_STATUSES = ("Pending", "Succeeded", "Failed")

# Entity -> payload field -> (staged column, validation predicate). A predicate that evaluates to null passes.
COLUMN_RULES = {
    "orders": {
        "createdAt": ("created_at", "created_at IS NOT NULL"),
        "customerHash": ("customer_hash", matches("customer_hash", r"^[0-9a-f]{64}\z")),
        "status": ("status", is_in("status", ORDER_STATUSES)),
        "source": ("source", is_in("source", ORDER_SOURCES)),
    },
    "order_items": {"itemType": ("item_type", is_in("item_type", ITEM_TYPES))},
    "tickets": {"status": ("status", is_in("status", TICKET_STATUSES))},
    "refunds": {"status": ("status", is_in("status", REFUND_STATUSES))},
}

# Column names that suggest PII or are retired, and an allowlist of known false positives.
PII_COLUMN_PATTERN = (
    "email|e_mail|phone|firstname|first_name|lastname|last_name|fullname|full_name|street|address|card|last4"
    "|purchaser|attendee|^pre_launch$"
)
PII_COLUMN_ALLOWLIST = ("gift_card_applied", "gift_card_key")


def column_verdicts(
    orders: DataFrame, items: DataFrame, tickets: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return one row per staged record and applicable rule: ``row_key``, ``rule_name``, ``value`` and ``failed``."""
    results = []
    for entity, records in zip(
        COLUMN_RULES, (orders, items, tickets, refunds), strict=True
    ):
        stack_args = ", ".join(
            f"'{entity}.{field}', CAST({column} AS STRING), ({predicate}) IS FALSE"
            for field, (column, predicate) in COLUMN_RULES[entity].items()
        )
        stack_expr = f"stack({len(COLUMN_RULES[entity])}, {stack_args}) AS (rule_name, value, failed)"
        results.append(
            records.selectExpr(f"{entity.removesuffix('s')}_key AS row_key", stack_expr)
        )
    return union_by_name(*results)


def summarize_column_rules(results: DataFrame) -> DataFrame:
    """Count the checked and failed records per rule, including rules for entities with no records."""
    rule_names = [
        (f"{entity}.{field}",)
        for entity, rules in COLUMN_RULES.items()
        for field in rules
    ]
    counts = aggregate(
        results,
        ["rule_name"],
        "count(*) AS rows_checked",
        "count_if(failed) AS rows_failed",
    )
    summary = merge_metrics_by_key(
        ["rule_name"],
        create_local_table(results.sparkSession, rule_names, "rule_name string"),
        counts,
    )
    return summary.selectExpr("*", "rows_failed = 0 AS passed")


def find_duplicate_keys(
    legacy_orders: DataFrame,
    legacy_lines: DataFrame,
    events: DataFrame,
    ad_clicks: DataFrame,
    social: DataFrame,
    spend: DataFrame,
) -> DataFrame:
    """Find duplicate keys in each source. Staging handles them, but a rising count indicates an upstream issue."""
    key_checks = {
        "legacy_order_id": (legacy_orders, "order_id"),
        "legacy_line_id": (legacy_lines, "line_id"),
        "event_legacy_id": (events, "legacy_id"),
        "click_id": (ad_clicks, "gclid"),
        "social_campaign_day": (social, "concat_ws('|', report_date, campaign_id)"),
        "spend_name": (
            spend,
            "concat_ws('|', report_date, platform, coalesce(lower(trim(campaign_name)), ''))",
        ),
    }
    duplicates = {
        name: repeated_keys(
            df.filter(f"{key} IS NOT NULL"), [f"CAST({key} AS STRING) AS key_value"]
        )
        for name, (df, key) in key_checks.items()
    }
    return union_with_label("check_name", duplicates)


def unreadable_payloads(shop_log: DataFrame, settings: Settings) -> DataFrame:
    """Return recently loaded raw rows whose non-null payload is not a JSON object, e.g. double-encoded JSON."""
    recent = shop_log.filter(f"{_is_recently_loaded(settings)} AND payload IS NOT NULL")
    return (
        with_parsed_json(recent, "payload", ["updatedAt"], "parsed")
        .filter("parsed IS NULL")
        .select(*RECORD_KEYS, "updated_at")
    )


def find_raw_payload_errors(
    shop_log: DataFrame, current: DataFrame, settings: Settings
) -> DataFrame:
    """Find recent malformed payloads, and current records that are older than the latest raw row for their key."""
    latest = aggregate(shop_log, RECORD_KEYS, "max(updated_at) AS newest_at")
    stale = (
        current.join(latest, list(RECORD_KEYS))
        .filter("updated_at < newest_at")
        .select(*RECORD_KEYS, "updated_at")
    )
    return union_with_label(
        "fault",
        {"not_an_object": unreadable_payloads(shop_log, settings), "stale": stale},
    )


def summarize_raw_payloads(
    shop_log: DataFrame, errors: DataFrame, settings: Settings
) -> DataFrame:
    is_recent = _is_recently_loaded(settings)
    row_counts = aggregate(
        shop_log,
        ["entity"],
        f"count_if({is_recent}) AS recent_rows",
        f"count_if({is_recent} AND payload IS NULL) AS null_payloads",
        "count(DISTINCT record_key) AS record_keys",
    )
    error_counts = aggregate(
        errors,
        ["entity"],
        "count_if(fault != 'stale') AS not_objects",
        "count_if(fault = 'stale') AS stale_keys",
    )
    return merge_metrics_by_key(["entity"], row_counts, error_counts).selectExpr(
        "*", "not_objects + stale_keys = 0 AS passed"
    )


def _is_recently_loaded(settings: Settings) -> str:
    return f"loaded_at >= {literal(settings.as_of - timedelta(days=3))}"


def scan_payloads_for_pii(objects: DataFrame, payload: str) -> DataFrame:
    """Return each payment object's ID as ``item``, flagging payloads that may contain an email address."""
    return objects.selectExpr(
        "entity AS target",
        "object_id AS item",
        f"contains({payload}, '@') IS TRUE AS found",
    )


def scan_columns_for_pii(
    spark: SparkSession, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each table's column names as ``item``, flagging names that suggest PII."""
    rows = [
        (table, column)
        for table, columns in columns_by_table.items()
        for column in columns
    ]
    is_pii = f"{matches('lower(item)', PII_COLUMN_PATTERN)} AND NOT {is_in('lower(item)', PII_COLUMN_ALLOWLIST)}"
    return create_local_table(spark, rows, "target string, item string").selectExpr(
        "*", f"{is_pii} AS found"
    )


def personal_columns(rows: DataFrame) -> DataFrame:
    """Return the column names of a table that suggest PII."""
    return (
        scan_columns_for_pii(rows.sparkSession, {"table": rows.columns})
        .filter("found")
        .selectExpr("item AS column_name")
    )


def logged_addresses(payment_log: DataFrame) -> DataFrame:
    """Return the keys of raw payment rows that may contain an email address. Payloads are never returned."""
    return payment_log.filter("contains(payload, '@')").select(*RECORD_KEYS)


def check_source_freshness(
    sessions: DataFrame, shop_log: DataFrame, search_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Check the freshness of sessions, orders and search reports."""
    orders = shop_log.filter("entity = 'orders'")
    queries = search_rows.filter("dimension_set = 'page_query'")
    checks = {
        "sessions": check_freshness(sessions, "session_date", settings.days_ago(3)),
        "shop_orders": check_freshness(
            orders, "loaded_at", settings.as_of - timedelta(hours=24)
        ),
        "search": check_freshness(
            queries, "fetched_at", settings.as_of - timedelta(hours=48)
        ),
    }
    return union_with_label("source_name", checks)


def search_grains(search_facts: DataFrame, days: int = 28) -> DataFrame:
    """Check that query clicks do not exceed the daily total and recent page clicks are within 10% of the total."""
    grains = {"total": "totals", "page": "page", "query": "page_query"}
    daily_clicks = aggregate(
        search_facts,
        ["property", "report_date"],
        *(
            f"sum(IF(dimension_set = '{grain}', clicks, NULL)) AS {name}_clicks"
            for name, grain in grains.items()
        ),
    )
    query_clicks = daily_clicks.filter("query_clicks IS NOT NULL").selectExpr(
        "property",
        "report_date",
        "query_clicks AS detail_clicks",
        "coalesce(total_clicks, 0) AS total_clicks",
    )
    # Window partitions stay small: one row per day for each site.
    last_date = "max(IF(total_clicks IS NULL, NULL, report_date)) OVER (PARTITION BY property) AS last_date"
    page_clicks = aggregate(
        daily_clicks.selectExpr("*", last_date).filter(
            f"report_date BETWEEN last_date - {days - 1} AND last_date"
        ),
        ["property", "last_date AS report_date"],
        f"{tally('page_clicks')} AS detail_clicks",
        f"{tally('total_clicks')} AS total_clicks",
    )
    is_within_tolerance = (
        "total_clicks <= 0 OR abs(detail_clicks - total_clicks) * 10 <= total_clicks"
    )
    checks = {
        "query_within_total": query_clicks.selectExpr(
            "*", "detail_clicks <= total_clicks AS passed"
        ),
        "pages_near_total": page_clicks.selectExpr(
            "*", f"{is_within_tolerance} AS passed"
        ),
    }
    return union_with_label("check_name", checks)
