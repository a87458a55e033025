"""Location, instructor and event dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans.lineage import derive_table, derive_tables


def zip_metro_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each postal code to the nearest metro that contains it, if any."""
    centroids, metros = derive_tables(spark, data_dir, "zip_centroids", "zip_metros")
    return centroids.select("zip_code").join(metros, "zip_code", "left")


def unified_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venues from both shops, each with its assigned or nearest metro."""
    return pick(
        derive_table(spark, data_dir, "unified_venues"),
        "venue_key venue_source legacy_id venue_name city state latitude longitude metro_key",
    )


def unified_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructors from both shops."""
    return pick(
        derive_table(spark, data_dir, "unified_instructors"),
        "instructor_key instructor_source legacy_id instructor_name city state start_date no_longer_teaches",
    )


def unified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from both shops with their venue, metro, instructor and era."""
    return pick(
        derive_table(spark, data_dir, "unified_events"),
        "event_key event_source legacy_id title status category event_date venue_key metro_key instructor_key era",
    )


def event_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's capacity, ticket price, seats sold and seats remaining."""
    return derive_table(spark, data_dir, "event_supply")


def event_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's start and end timestamps, weekday, month and season."""
    return derive_table(spark, data_dir, "event_schedule")
