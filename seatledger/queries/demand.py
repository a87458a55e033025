"""Booking curves, event performance and the sell-out analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table, derive_tables
from seatledger.plans.publishing import publish
from seatledger.reports import demand_model, sellout
from seatledger.settings import DEFAULTS
from seatledger.sources.store import TableStore


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event's cumulative seats, revenue and ad spend by day, partitioned by month."""
    return publish(spark, data_dir, "booking_curve").drop("snapshot_month")


def pace_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time in days of each event's first sale and each 25% capacity milestone."""
    return derive_table(spark, data_dir, "pace_milestones")


def event_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event's sales, revenue and contribution after ad spend."""
    return pick(
        publish(spark, data_dir, "event_economics"),
        """event_key capacity seats_sold bookings customers realized_revenue net_distributable platform_share
        instructor_share fee_actual_share utilisation utilisation_band sold_out materials_estimate ad_spend
        contribution share_per_available_seat contribution_per_available_seat share_per_sold_seat
        contribution_per_sold_seat""",
    )


def event_peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event performance mart and return each event's peer benchmarks."""
    return pick(
        publish(spark, data_dir, "event_peer_benchmarks"),
        """event_key peer_count utilisation_peers pace_peers share_peers contribution_peers median_utilisation
        median_pace median_share median_contribution utilisation_vs_peers share_vs_peers contribution_vs_peers""",
    )


def event_class_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's class type, price band and capacity band."""
    events = sellout.with_class_bands(
        *derive_tables(spark, data_dir, "event_catalog", "event_prices")
    )
    return pick(events, "event_key class_type price_band capacity_band")


def event_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in the sell-out analysis with their market, segment and outcome."""
    return derive_table(spark, data_dir, "event_segments")


def sellout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through, sell-outs and earnings by year, month, market, class type, timing, capacity, price and instructor."""
    return sellout.compute_sell_through(derive_table(spark, data_dir, "event_segments"))


def sellout_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sold-out public classes by sell-out lead time."""
    return sellout.compute_sellout_lead_time(
        derive_table(spark, data_dir, "event_segments")
    )


def room_size_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seats sold and sell-out rates between small and large rooms within each market."""
    return sellout.compare_room_sizes(derive_table(spark, data_dir, "event_segments"))


def booking_pace_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking curve quartiles per metro, used to benchmark the pace of classes still on sale."""
    return sellout.compute_pace_quartiles(
        *derive_tables(spark, data_dir, "sales_curve", "unified_events"), DEFAULTS
    )


def seat_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict seat demand for each public class and publish the model's test error and feature importance."""
    fit_result = demand_model.fit(derive_table(spark, data_dir, "event_segments"))
    store = TableStore(spark)
    store.publish("demand_model_errors", fit_result.errors)
    store.publish("demand_model_influence", fit_result.influence)
    return fit_result.predictions


def market_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contribution after ad spend by market and event month, with unallocated spend reported separately."""
    return derive_table(spark, data_dir, "market_contribution")


def opportunity_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's platform share uplift from higher prices, larger rooms and fewer unsold seats."""
    return derive_table(spark, data_dir, "opportunity_register")


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish booking lead times by metro, venue, category and weekday in each era."""
    return publish(spark, data_dir, "booking_lead_times")
