"""Scheduled jobs and loaders, run from an empty store up to the default as-of date."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import pick
from seatledger.plans import scheduled
from seatledger.plans.lineage import derive_table, build_lineage
from seatledger.run import Run
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources import search_loader, spend_loader
from seatledger.sources.store import TableStore
from seatledger.staging.spend_csv import newest_rows
from seatledger.streaming import lookback


def _build_run_settings(*days_ago: int) -> list[Settings]:
    return [
        replace(DEFAULTS, as_of=DEFAULTS.as_of - timedelta(days=days))
        for days in days_ago
    ]


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history, audit and publish the full model, and return the row count per table."""
    with Run("daily", TableStore(spark)) as run:
        scheduled.run_daily(run, build_lineage(spark, data_dir))
    return scheduled.count_published_rows(run.store)


def load_search_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill search reports as of three days ago, run today's incremental load and return the raw rows."""
    store = TableStore(spark)
    search_rows = derive_table(spark, data_dir, "search_rows")
    for settings in _build_run_settings(3, 0):
        with Run("load_search", store, settings) as run:
            search_loader.load_search(run, search_rows)
    return pick(
        search_loader.stored_rows(store),
        "record_key updated_at property dimension_set report_date clicks impressions ctr avg_position",
    )


def load_spend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load all spend uploads and return the latest record for each campaign and day."""
    with Run("load_spend", TableStore(spark)) as run:
        landing_dir = f"{run.store.path('spend_uploads')}/{run.run_id}"
        uploads = spend_loader.land_uploads(
            derive_table(spark, data_dir, "spend_files"), landing_dir
        )
        run.attempt("load.spend", lambda: spend_loader.load_spend(run, uploads))
    return pick(
        newest_rows(spend_loader.stored_rows(run.store)),
        "platform report_date campaign_name record_key spend impressions clicks file_path file_version",
    )


def refresh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table as of three days ago, run each daily refresh since and return the stored table."""
    store = TableStore(spark)
    web_hits = derive_table(spark, data_dir, "web_hits")
    for settings in _build_run_settings(3, 2, 1, 0):
        lookback.refresh_sessions(store, web_hits, settings)
    return pick(
        store.read(lookback.SESSIONS_TABLE),
        "session_date session_key session_start_at source medium campaign channel_group page_views",
    )


def merge_purchase_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase bridge as of three days ago, run each daily merge since and return the stored table."""
    store = TableStore(spark)
    web_hits = derive_table(spark, data_dir, "web_hits")
    for settings in _build_run_settings(3, 2, 1, 0):
        lookback.merge_bridge(store, web_hits, settings)
    return store.read(lookback.BRIDGE_TABLE)
