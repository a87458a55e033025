"""Flatten the clickstream export into typed hit records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from seatledger.functions.text import as_integer, matches
from seatledger.settings import DEFAULTS, Settings

SESSION_KEY = "concat(user_pseudo_id, '.', session_id)"

_DAILY_SHARD_PATTERN = r"^\d{8}\z"


def filter_daily_shards(
    web_hits: DataFrame, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Filter hits to the daily shards in an inclusive date range, pruning partitions and row groups.

    Intraday shards are excluded because their hits are delivered again in the daily shard.
    """
    range_filter = f"shard BETWEEN '{start_date:%Y%m%d}' AND '{end_date:%Y%m%d}'"
    return web_hits.filter(
        f"{range_filter} AND {matches('shard', _DAILY_SHARD_PATTERN)}"
    )


def flatten(web_hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten the daily shards from ``hits_floor`` onward, one row per hit. Placeholder sources become null."""
    manual_campaign = "session_traffic_source_last_click.manual_campaign"
    ads_campaign = "session_traffic_source_last_click.google_ads_campaign"
    iso_date = "concat(left(event_date, 4), '-', substr(event_date, 5, 2), '-', substr(event_date, 7))"
    # Extract the parameters in a separate projection so each lookup runs once, not in every branch that uses it.
    hits_with_params = filter_daily_shards(web_hits, settings.hits_floor).selectExpr(
        "*",
        f"{_event_param('session_engaged')} AS engaged",
        *(
            f"{_string_event_param(key)} AS tagged_{key}"
            for key in ("source", "medium", "campaign")
        ),
    )
    return hits_with_params.selectExpr(
        "user_pseudo_id",
        f"{_event_param('ga_session_id')}.int_value AS session_id",
        "event_name",
        "timestamp_micros(event_timestamp) AS event_at",
        f"IF({matches('event_date', _DAILY_SHARD_PATTERN)}, try_cast({iso_date} AS DATE), NULL) AS event_date",
        f"{_string_event_param('page_location')} AS page_location",
        f"{_null_if_unset('tagged_source')} AS hit_source",
        f"{_null_if_unset('tagged_medium')} AS hit_medium",
        f"{_null_if_unset('tagged_campaign')} AS hit_campaign",
        f"coalesce(engaged.int_value, {as_integer('engaged.string_value')}) AS session_engaged",
        f"{_null_if_unset(f'{manual_campaign}.source')} AS click_source",
        f"{_null_if_unset(f'{manual_campaign}.medium')} AS click_medium",
        f"{_null_if_unset(f'{manual_campaign}.campaign_name')} AS click_campaign",
        f"{ads_campaign}.campaign_id AS ads_campaign_id",
        f"{_null_if_unset(f'{ads_campaign}.campaign_name')} AS ads_campaign_name",
        "collected_traffic_source.gclid",
        "device.category AS device_category",
        "geo.country",
        "geo.region",
        "geo.city",
        f"coalesce(ecommerce.transaction_id, {_string_event_param('transaction_id')}) AS transaction_id",
        "ecommerce.purchase_revenue",
    )


def _event_param(key: str) -> str:
    """Build SQL for the value of the first event parameter with ``key``. Unlike a lambda, this supports codegen."""
    return f"get(event_params, CAST(array_position(event_params.key, '{key}') AS INT) - 1).value"


def _string_event_param(key: str) -> str:
    return f"{_event_param(key)}.string_value"


def _null_if_unset(expr: str) -> str:
    """Map blanks and placeholders to null. Both sort before ``)``, so the check short-circuits for most values."""
    return (
        f"IF({expr} < ')' AND lower(trim({expr})) IN ('', '(not set)'), NULL, {expr})"
    )
