"""Report jobs. Each reads published tables where available and builds the rest from the landed data."""

from __future__ import annotations

from seatledger.plans.lineage import redirect_to_published
from seatledger.plans.publishing import (
    define_published_reads,
    publish_tables,
    select_publish_specs,
)
from seatledger.plans.scheduled import DAILY_TABLES
from seatledger.plans.warehouse import TableDefinitions
from seatledger.run import Run

# Output tables of each report.
REPORTS = {
    "brief": (
        "brief_headline",
        "brief_alerts",
        "brief_channels",
        "brief_landing_pages",
        "brief_trend",
        "brief_campaigns",
    ),
    "traffic": ("traffic_report", "purchase_tracking_gaps"),
    "ads": ("ad_pacing", "ad_account_totals", "ad_top_terms"),
    "journeys": ("checkout_funnel", "multi_touch_attribution", "abandoned_checkouts"),
    "markets": ("market_contribution", "opportunity_register", "booking_lead_times"),
    "exceptions": ("ledger_exceptions", "ledger_exceptions_by_year"),
}


def publish_report(run: Run, definitions: TableDefinitions, report: str) -> None:
    """Publish a report's tables. The brief depends on the KPI mart, which is published first if missing."""
    prerequisites = (
        ["daily_kpis"]
        if report == "brief" and run.store.current("daily_kpis") is None
        else []
    )
    specs = select_publish_specs(run.settings, [*prerequisites, *REPORTS[report]])
    publish_tables(run, _use_published_tables(run, definitions), specs)


def check_pinned_values(run: Run, definitions: TableDefinitions) -> None:
    """Publish the check result for each pinned value and log failures under ``pin_verdicts.hold``."""
    publish_tables(
        run,
        _use_published_tables(run, definitions),
        select_publish_specs(run.settings, ["pin_verdicts"]),
    )


def _use_published_tables(run: Run, definitions: TableDefinitions) -> TableDefinitions:
    published = {name for name in DAILY_TABLES if run.store.current(name)}
    return redirect_to_published(
        definitions | define_published_reads(run.store, published), published
    )
