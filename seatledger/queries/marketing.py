"""Attribution, ad spend, the KPI and paid-media marts, and the daily reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table, derive_tables
from seatledger.plans.publishing import publish
from seatledger.plans.reporting import REPORTS
from seatledger.reports import brief, rollups
from seatledger.settings import DEFAULTS


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order with its session, channel, metro and attributed revenue."""
    return pick(
        derive_table(spark, data_dir, "order_attribution"),
        """order_key business_date era order_type is_transfer is_first_order session_key channel_group metro_key
        seats gross_revenue net_revenue net_distributable platform_share""",
    )


def session_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each paid session to its ad campaign."""
    return derive_table(spark, data_dir, "session_campaigns")


def unified_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily spend per campaign from search ads, the social connector and CSV uploads."""
    return publish(spark, data_dir, "unified_ad_spend")


def campaign_metro_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spend row to a metro based on its campaign name."""
    return pick(
        derive_table(spark, data_dir, "metro_spend"),
        "report_date platform campaign_key campaign_name spend matched_prefix metro_key",
    )


def ad_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily spend allocated across the events that sold seats, and the unallocated remainder."""
    return publish(spark, data_dir, "ad_spend_allocation", "unallocated_ad_spend")


def unallocated_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend for the days and metros in which no event sold a seat."""
    return derive_table(spark, data_dir, "unallocated_ad_spend")


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI mart: traffic, orders and financial metrics by date, era, channel and metro."""
    return publish(spark, data_dir, "daily_kpis")


def paid_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the paid-media mart: spend and attributed results per campaign and day."""
    return pick(
        publish(spark, data_dir, "paid_performance"),
        """report_date platform campaign_key campaign_name metro_key era spend impressions clicks sessions orders
        seats net_revenue platform_share contribution roas cpa""",
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs overall, by channel and by metro."""
    return rollups.compute_monthly_kpis(derive_table(spark, data_dir, "metro_kpis"))


def campaign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contribution, return on ad spend (ROAS) and cost per order by campaign and by metro."""
    return rollups.compute_campaign_returns(
        derive_table(spark, data_dir, "paid_performance")
    )


def morning_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI mart and all downstream morning report tables, and return the headline comparison."""
    return publish(spark, data_dir, *REPORTS["brief"], "daily_kpis")


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the morning report's alerts: sharp KPI drops, traffic without orders and unreliable tracking."""
    return brief.alerts(
        brief.headline(derive_table(spark, data_dir, "recent_kpis"), DEFAULTS)
    )


def channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's sessions, ticket orders and revenue for each of the nine channels."""
    return brief.channel_breakdown(
        derive_table(spark, data_dir, "recent_kpis"), DEFAULTS
    )


def daily_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions, ticket orders and search-ad metrics for the last 28 days."""
    return brief.trend_series(
        *derive_tables(spark, data_dir, "recent_kpis", "ad_stats"), DEFAULTS
    )


def top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's top eight landing pages by traffic, with their attributed ticket orders."""
    return derive_table(spark, data_dir, "brief_landing_pages")


def ads_pacing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the search-ads report with its account totals and top terms, and return the campaign table."""
    return pick(
        publish(spark, data_dir, *REPORTS["ads"]),
        """campaign_id campaign_name budget cost clicks impressions conversions conversions_value cost_7d clicks_7d
        impressions_7d conversions_7d conversions_value_7d flag""",
    )


def ads_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search-ad account's totals for yesterday and the last week, with its daily budget utilisation."""
    return derive_table(spark, data_dir, "ad_account_totals")


def campaign_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's top five campaigns by cost, plus up to two additional flagged campaigns."""
    return derive_table(spark, data_dir, "brief_campaigns")


def top_paid_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve search terms by cost over the last week."""
    return derive_table(spark, data_dir, "ad_top_terms")


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily orders and revenue by channel under the first-touch, last-touch and linear attribution models."""
    return publish(spark, data_dir, "multi_touch_attribution")
