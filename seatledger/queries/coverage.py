"""Ad coverage of bookable classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans.coverage_replay import replay_coverage
from seatledger.plans.coverage_sync import sync_coverage
from seatledger.plans.lineage import derive_table, build_lineage
from seatledger.run import Run
from seatledger.sources.store import TableStore


def bookable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned inventory, with one row per run and bookable class."""
    return derive_table(spark, data_dir, "bookable_inventory")


def inventory_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's inventory passes the sanity checks required to apply changes."""
    return derive_table(spark, data_dir, "coverage_runs")


def allowed_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum size of each ad radius that avoids overlapping a metro."""
    return pick(
        derive_table(spark, data_dir, "sized_areas").filter("kind = 'radius'"),
        "area_key gap_miles allowed_miles",
    )


def circle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookable classes within each metro and ad radius per run."""
    return derive_table(spark, data_dir, "circle_coverage")


def uncovered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookable classes outside all ad targeting areas."""
    return derive_table(spark, data_dir, "uncovered_listings").drop("arrival")


def greedy_radius_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new ad radii that together cover all uncovered classes in the latest run."""
    return derive_table(spark, data_dir, "new_radii")


def promotion_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive runs in which each ad radius has met the threshold for promotion to a metro."""
    return derive_table(spark, data_dir, "promotion_streaks")


def coverage_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly coverage job and return its plan of campaign status and radius changes."""
    with Run("coverage", TableStore(spark)) as run:
        plan = sync_coverage(run, build_lineage(spark, data_dir))
    return pick(plan, "action area_key latitude longitude miles listing_count applied")


def coverage_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and apply ad coverage week by week and return each area's action, count and streak per run."""
    with Run("replay", TableStore(spark)) as run:
        return replay_coverage(run, build_lineage(spark, data_dir))
