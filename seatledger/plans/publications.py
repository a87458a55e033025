"""Publish specs: the unique key, storage layout and data quality checks of each published table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from seatledger.audits import conservation, integrity, rules, sources
from seatledger.models import kpis, lead_times, spend
from seatledger.plans.warehouse import TableDefinition, view
from seatledger.settings import Settings
from seatledger.sources.store import TableVersion
from seatledger.staging import search


@dataclass(frozen=True)
class PublishSpec:
    """Configuration for writing, auditing and committing a table.

    Each check takes the new rows, followed by its other inputs, and returns the rows that violate it.
    ``complete`` turns a draft into the version to commit; incremental builds use it to add the existing rows.
    ``write`` overrides the draft step entirely. It returns a callback that finalizes the version while the checks run,
    and the DataFrame to audit and pass downstream.
    """

    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    checks: Mapping[str, TableDefinition] = field(default_factory=dict)
    complete: Callable[[TableVersion], TableVersion] = lambda draft: draft
    write: (
        Callable[[DataFrame], tuple[Callable[[], TableVersion], DataFrame]] | None
    ) = None


def _define_audit_check(
    audit: Callable[..., DataFrame], *inputs: str, **options
) -> TableDefinition:
    return view(lambda *dfs: rules.failed(audit(*dfs, **options)), *inputs)


def build_publish_specs(settings: Settings) -> dict[str, PublishSpec]:
    event_totals = _define_audit_check(conservation.event_totals, "bookings")
    kpi_totals = _define_audit_check(
        conservation.kpi_totals, "session_channels", "flagged_orders", "bookings"
    )
    return {
        "shop_orders": PublishSpec(("order_key",)),
        "unified_venues": PublishSpec(("venue_key",)),
        "unified_instructors": PublishSpec(
            ("instructor_key",), checks={"anonymous": view(sources.personal_columns)}
        ),
        "unified_events": PublishSpec(
            ("event_key",), checks={"imported_once": view(integrity.imported_twice)}
        ),
        "unified_orders": PublishSpec(
            ("order_key",),
            checks={
                "net_within_gross": view(integrity.order_violations),
                "counted_once": view(integrity.orders_in_both_shops, "shop_orders"),
            },
        ),
        "unified_order_items": PublishSpec(("order_item_key",)),
        "ticket_facts": PublishSpec(("ticket_key",)),
        "refund_facts": PublishSpec(("refund_key",)),
        "payment_order_match": PublishSpec(
            ("txn_id",), checks={"anonymous": view(sources.personal_columns)}
        ),
        "seat_transfers": PublishSpec(("order_item_key",)),
        "customer_identity": PublishSpec(("order_key",)),
        "order_item_economics": PublishSpec(
            ("order_item_key",),
            checks={
                "transfers_conserve": _define_audit_check(
                    conservation.transfer_balance,
                    "seat_holds",
                    "archive_lines",
                    "line_deductions",
                ),
                "orders_add_up": _define_audit_check(
                    conservation.order_money,
                    "line_deductions",
                    "paid_orders",
                    "order_payment_totals",
                ),
            },
        ),
        "ticket_bookings": PublishSpec(
            ("order_item_key",),
            checks={
                "shares_and_fees": view(integrity.line_violations, settings=settings),
                "known_links": view(
                    integrity.broken_booking_links, "event_catalog", "paid_orders"
                ),
            },
        ),
        "customer_lifetime": PublishSpec(
            ("customer_hash",), checks={"anonymous": view(sources.personal_columns)}
        ),
        "web_sessions": PublishSpec(
            ("session_key",),
            partition_by="session_date",
            checks={
                "no_phantom_source": view(
                    integrity.session_violations, settings=settings
                )
            },
        ),
        "purchase_bridge": PublishSpec(("order_key",)),
        "search_daily_facts": PublishSpec(
            search.GRAIN,
            partition_by="dimension_set",
            checks={"grains_agree": _define_audit_check(sources.search_grains)},
        ),
        "unified_ad_spend": PublishSpec(
            spend.CAMPAIGN_DAY_KEYS,
            checks={
                "matches_platforms": _define_audit_check(
                    conservation.platform_spend_balance, "ad_stats", "social_spend"
                )
            },
        ),
        "ad_spend_allocation": PublishSpec(
            (*spend.SPEND_POOL_KEYS, "event_key"),
            checks={
                "spend_conserved": _define_audit_check(
                    conservation.daily_spend_balance, "unified_ad_spend"
                )
            },
        ),
        "unallocated_ad_spend": PublishSpec(spend.SPEND_POOL_KEYS),
        "booking_curve": PublishSpec(
            ("event_key", "snapshot_date"),
            partition_by="snapshot_month",
            sort_by=("event_key", "snapshot_date"),
            checks={
                "curve_closes": _define_audit_check(
                    conservation.curve_closure, "event_catalog", "bookings"
                )
            },
        ),
        "event_economics": PublishSpec(
            ("event_key",),
            checks={
                "matches_bookings": event_totals.reading(
                    bookings="event_key net_seats realized_revenue platform_share"
                )
            },
        ),
        "event_peer_benchmarks": PublishSpec(("event_key",)),
        "daily_kpis": PublishSpec(
            kpis.GRAIN,
            checks={"matches_facts": kpi_totals.reading(bookings="platform_share")},
        ),
        # This is also the join key for sessions, so uniqueness ensures that each session matches at most one row.
        "paid_performance": PublishSpec(
            spend.CAMPAIGN_DAY_KEYS,
            checks={
                "spend_conserved": _define_audit_check(
                    conservation.daily_spend_balance, "unified_ad_spend"
                )
            },
        ),
        "multi_touch_attribution": PublishSpec(
            ("business_date", "model", "channel_group"),
            checks={
                "models_conserve": _define_audit_check(
                    conservation.attribution_balance, "tracked_orders"
                )
            },
        ),
        "checkout_funnel": PublishSpec(("session_date", "channel_group", "stage")),
        "abandoned_checkouts": PublishSpec(("checkout_session_key",)),
        "booking_lead_times": PublishSpec(lead_times.GRAIN),
        "purchase_tracking_gaps": PublishSpec(("business_date",)),
        "ledger_exceptions": PublishSpec(("finding", "record_key")),
        "pin_verdicts": PublishSpec(("pin_id",), checks={"hold": view(rules.failed)}),
        "orders_reconciliation": PublishSpec(
            ("business_date",),
            checks={
                "recent_variances": view(integrity.recent_variances, settings=settings)
            },
        ),
    }


def build_daily_checks(settings: Settings) -> dict[str, TableDefinition]:
    """Return the source-level and model-wide checks that are not tied to a single table."""

    def find_stale_feeds(*feeds: DataFrame) -> DataFrame:
        return sources.check_source_freshness(*feeds, settings).filter("stale")

    return {
        "feeds.fresh": view(
            find_stale_feeds, "web_sessions", "shop_log", "search_rows"
        ),
        "shop.column_rules": view(
            lambda results_df: results_df.filter("failed"), "column_verdicts"
        ),
        "shop.tickets_have_events": view(
            integrity.tickets_without_event, "shop_tickets", "event_catalog"
        ),
        "shop.payloads_are_objects": view(
            sources.unreadable_payloads, "shop_log", settings=settings
        ),
        "payments.anonymous": view(sources.logged_addresses, "payment_log"),
        "model.coverage_rates": _define_audit_check(
            integrity.coverage_rates,
            "customer_orders",
            "order_payment_totals",
            "bookings",
            "payment_transactions",
            "line_deductions",
            settings=settings,
        ),
        "model.metric_bounds": _define_audit_check(
            integrity.metric_bounds, "paid_orders", "daily_kpis", "customer_lifetime"
        ),
    }
