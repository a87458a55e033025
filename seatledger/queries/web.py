"""Queries for web sessions, tracked purchases and organic search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.models import sessions
from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table
from seatledger.plans.publishing import publish
from seatledger.reports import traffic


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hits into sessions, keeping the raw landing page and traffic source."""
    return sessions.sessionize(derive_table(spark, data_dir, "hits")).drop(
        "hits", "region", "city"
    )


def repair_phantom_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's traffic source after reattributing referrals from the sign-in and payment sites."""
    return pick(
        derive_table(spark, data_dir, "web_sessions"),
        "session_key is_phantom inherited source medium campaign",
    )


def landing_url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's landing page path and decoded on-site search text."""
    sessions_df = sessions.with_landing_fields(
        sessions.sessionize(derive_table(spark, data_dir, "hits"))
    )
    return pick(sessions_df, "session_key landing_page_path search_text")


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date-partitioned sessions table with corrected attribution and marketing channel."""
    return pick(
        publish(spark, data_dir, "web_sessions"),
        """session_key user_pseudo_id session_start_at session_date era landing_page_path source medium campaign
        gclid ads_campaign_id engaged page_views channel_group""",
    )


def purchase_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bridge table that maps each tracked order to a single session."""
    return publish(spark, data_dir, "purchase_bridge").drop("stored_on")


def web_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sessions, users and tracked purchases by period, day, channel and landing page."""
    return publish(spark, data_dir, "traffic_report")


def visitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per month and channel."""
    return traffic.visitor_reach(derive_table(spark, data_dir, "web_sessions"))


def top_organic_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top ten search queries by clicks for the 28 days ending on its latest report date."""
    return traffic.get_top_organic_queries(
        derive_table(spark, data_dir, "search_daily_facts")
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish session counts for each funnel stage (class view, checkout, purchase) by day and channel."""
    return publish(spark, data_dir, "checkout_funnel")


def purchase_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily counts of untracked, duplicate-tracked and unattributed orders, and orphaned purchase events."""
    return publish(spark, data_dir, "purchase_tracking_gaps")
