"""Staging for ad platform reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.operators.ranking import first_per_key
from seatledger.settings import DEFAULTS, Settings

_SNAPSHOT_COLUMNS = (
    "campaign_name",
    "status",
    "primary_status",
    "budget_id",
    "budget_micros",
)


def search_report(
    ad_reports: DataFrame, report: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the given search ads report, or no rows if search ads are disabled."""
    return ad_reports.filter(
        f"{settings.search_ads_enabled} AND report = {literal(report)}"
    )


def social_report(ad_reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the daily social report for the configured account, or no rows if the connector is disabled."""
    report_filter = (
        f"report = 'social_daily' AND account_id = {literal(settings.social_account)}"
    )
    return ad_reports.filter(f"{settings.social_connector_enabled} AND {report_filter}")


def current_campaigns(
    ad_reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest snapshot of each search campaign."""
    order_by = "report_date DESC, " + ", ".join(
        f"{column} NULLS LAST" for column in _SNAPSHOT_COLUMNS
    )
    snapshots = search_report(ad_reports, "search_campaigns", settings)
    return first_per_key(snapshots, ["campaign_id"], order_by).select(
        "campaign_id", *_SNAPSHOT_COLUMNS
    )
