"""Lineage of the model: each table's build function and input tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from seatledger.audits import exceptions, pins, tracking
from seatledger.audits.sources import COLUMN_RULES, column_verdicts
from seatledger.models import (
    attribution,
    checkouts,
    coverage,
    customers,
    demand,
    economics,
    events,
    journeys,
    kpis,
    lead_times,
    orders,
    payments,
    places,
    sessions,
    spend,
    transfers,
)
from seatledger.operators.relational import pick
from seatledger.plans.columns import COLUMNS_READ
from seatledger.plans.warehouse import (
    TableDefinitions,
    EagerInput,
    SharedInput,
    Warehouse,
    table,
    view,
)
from seatledger.reports import ads as ad_reports
from seatledger.reports import brief, markets, sellout, traffic
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.landed import SCHEMAS, read_landed
from seatledger.staging import ads, archive, hits, search, shop, spend_csv
from seatledger.staging import payments as processor
from seatledger.streaming.lookback import stamped_bridge

# Maps each base table to the published table that enriches the same rows with extra columns. Ad hoc queries use
# the base table to skip the geography, identity or session enrichment that they do not need.
ENRICHED_BASE_TABLES = {
    "event_catalog": "unified_events",
    "linked_events": "unified_events",
    "paid_orders": "unified_orders",
    "seat_holds": "seat_transfers",
    "bookings": "ticket_bookings",
    "event_bookings": "ticket_bookings",
    "event_outcomes": "event_economics",
    "session_channels": "web_sessions",
    "session_landings": "web_sessions",
    "session_visitors": "web_sessions",
}


def derive_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a single table from the landed data."""
    return derive_tables(spark, data_dir, name, settings=settings)[0]


def derive_tables(
    spark: SparkSession, data_dir: str, *names: str, settings: Settings = DEFAULTS
) -> list[DataFrame]:
    """Compute several tables from the landed data, building shared dependencies only once."""
    return Warehouse(spark, build_lineage(spark, data_dir, settings), names).tables(
        *names
    )


def build_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> TableDefinitions:
    """Return definitions for the landed tables in ``data_dir`` and all tables derived from them."""
    landed = {
        name: view(
            read_landed, spark=spark, data_dir=data_dir, name=name, settings=settings
        )
        for name in SCHEMAS
    }
    return landed | build_derived_definitions(settings)


def build_derived_definitions(settings: Settings = DEFAULTS) -> TableDefinitions:
    builders = (
        _define_staging_tables,
        _define_catalog_tables,
        _define_commerce_tables,
        _define_economics_tables,
        _define_marketing_tables,
        _define_demand_tables,
        _define_coverage_tables,
        _define_report_tables,
        _define_study_tables,
    )
    return {
        name: definition.reading(**COLUMNS_READ.get(name, {}))
        for builder in builders
        for name, definition in builder(settings).items()
    }


def redirect_to_published(
    definitions: TableDefinitions, published: set[str]
) -> TableDefinitions:
    """Replace base table inputs with their published, enriched tables so that consumers wait for those audits."""
    redirects = {
        base: enriched
        for base, enriched in ENRICHED_BASE_TABLES.items()
        if enriched in published
    }

    def resolve_input(source: str, consumer: str) -> str:
        enriched = redirects.get(source, consumer)
        return source if enriched == consumer else enriched

    return {
        name: replace(
            definition,
            inputs=tuple(resolve_input(source, name) for source in definition.inputs),
        )
        for name, definition in definitions.items()
    }


def _define_staging_tables(settings: Settings) -> TableDefinitions:
    return {
        **{
            f"shop_{entity}": table(shop.stage_entity, "shop_log", entity=entity)
            for entity in shop.COLUMNS
        },
        "column_verdicts": table(
            column_verdicts, *(f"shop_{entity}" for entity in COLUMN_RULES)
        ),
        "clean_payments": view(processor.clean_objects, "payment_objects"),
        "payment_transactions": table(processor.stage_transactions, "clean_payments"),
        "payment_refunds": table(processor.stage_refunds, "clean_payments"),
        "archive_orders": table(archive.stage_orders, "legacy_orders"),
        "archive_lines": table(archive.stage_lines, "legacy_lines", "legacy_posts"),
        "hits": view(hits.flatten, "web_hits", settings=settings),
        "search_statements": table(search.newest_statements, "search_rows"),
        "search_daily_facts": table(search.search_facts, "search_statements"),
        **{
            f"search_{grain}_daily": view(
                search.of_grain, "search_daily_facts", dimension_set=grain
            )
            for grain in search.DIMENSION_SETS
        },
        "spend_records": table(spend_csv.read_records, "spend_files"),
        "spend_verdicts": table(spend_csv.file_verdicts, "spend_records"),
        "accepted_spend": table(
            spend_csv.accepted_rows, "spend_records", "spend_verdicts"
        ),
        "uploaded_spend": table(spend_csv.newest_rows, "accepted_spend"),
        "ad_stats": view(
            ads.search_report, "ad_reports", report="search_stats", settings=settings
        ),
        "ad_terms": view(
            ads.search_report, "ad_reports", report="search_terms", settings=settings
        ),
        "ad_clicks": view(
            ads.search_report, "ad_reports", report="search_clicks", settings=settings
        ),
        "ad_campaigns": view(ads.current_campaigns, "ad_reports", settings=settings),
        "social_spend": view(ads.social_report, "ad_reports", settings=settings),
    }


def _define_catalog_tables(settings: Settings) -> TableDefinitions:
    return {
        "metros": view(places.metro_circles, "geo_areas"),
        "zip_metros": table(places.zip_metros, "zip_centroids", "metros"),
        "venues": table(places.venue_directory, "shop_venues", "legacy_posts"),
        "unified_venues": table(places.place_venues, SharedInput("venues"), "metros"),
        "unified_instructors": table(
            places.instructors, "shop_instructors", "legacy_posts"
        ),
        "event_catalog": table(
            events.event_catalog, "shop_events", "legacy_posts", settings=settings
        ),
        "linked_events": table(
            events.link_events, "event_catalog", "venues", "unified_instructors"
        ),
        "unified_events": table(
            events.unified_events,
            "event_catalog",
            "unified_venues",
            "unified_instructors",
        ),
        "event_schedule": view(events.schedule, "event_catalog", settings=settings),
        "event_prices": table(
            events.prices, "event_catalog", "archive_orders", "archive_lines"
        ),
        "event_supply": table(
            events.supply,
            "event_catalog",
            "event_prices",
            "shop_tickets",
            "shop_orders",
        ),
    }


def _define_commerce_tables(settings: Settings) -> TableDefinitions:
    return {
        "paid_in_shop": table(
            orders.paid_in_shop, "shop_orders", "shop_order_items", "shop_refunds"
        ),
        "paid_in_archive": table(
            orders.paid_in_archive, "archive_orders", "archive_lines"
        ),
        "paid_orders": table(
            orders.paid_orders, "paid_in_shop", "paid_in_archive", settings=settings
        ),
        "unified_orders": table(orders.with_billing_metro, "paid_orders", "zip_metros"),
        "unified_order_items": table(
            orders.order_items,
            "shop_order_items",
            "archive_lines",
            "archive_orders",
            "event_catalog",
        ),
        "ticket_facts": table(
            orders.ticket_facts, "shop_tickets", "shop_orders", settings=settings
        ),
        "refund_facts": table(
            orders.refund_facts, "shop_refunds", "shop_orders", settings=settings
        ),
        "payment_order_match": table(
            payments.match_orders,
            SharedInput("payment_transactions"),
            SharedInput("shop_orders"),
            settings=settings,
        ),
        "order_payment_totals": table(payments.order_totals, "payment_order_match"),
        "transfer_orders": table(
            transfers.transfer_orders, "archive_orders", "archive_lines"
        ),
        "transfer_roots": table(
            transfers.transfer_roots,
            SharedInput("transfer_orders"),
            "archive_orders",
            settings=settings,
        ),
        "seat_holds": table(
            transfers.seat_holds,
            SharedInput("transfer_roots"),
            SharedInput("archive_lines"),
        ),
        "seat_transfers": table(
            transfers.seat_transfers, "seat_holds", "unified_order_items"
        ),
        "flagged_orders": view(
            transfers.with_transfer_flag, "paid_orders", "transfer_roots"
        ),
        "customer_identity": table(
            customers.resolve_identity,
            "shop_orders",
            "archive_orders",
            "payment_order_match",
            "transfer_roots",
        ),
        "customer_orders": table(
            customers.with_customer, "flagged_orders", "customer_identity"
        ),
        "first_orders": table(
            customers.flag_first_orders, SharedInput("customer_orders")
        ),
        "orders_reconciliation": table(
            payments.reconcile,
            "flagged_orders",
            "order_payment_totals",
            "payment_order_match",
            "refund_facts",
            settings=settings,
        ),
    }


def _define_economics_tables(settings: Settings) -> TableDefinitions:
    return {
        "line_revenue": table(
            economics.line_revenue, SharedInput("unified_order_items"), "paid_orders"
        ),
        "line_deductions": table(
            economics.line_deductions,
            SharedInput("unified_order_items"),
            "paid_orders",
            "order_payment_totals",
            "shop_tickets",
            settings=settings,
        ),
        "seat_routes": table(
            transfers.seat_routes, SharedInput("seat_holds"), "archive_lines"
        ),
        "seat_moves": table(economics.seat_moves, "seat_routes", "line_deductions"),
        "order_item_economics": table(
            economics.item_economics,
            "line_deductions",
            "seat_holds",
            "seat_moves",
            settings=settings,
        ),
        "bookings": table(economics.bookings, "order_item_economics", "event_catalog"),
        "ticket_bookings": table(
            economics.with_customer, "bookings", EagerInput("customer_identity")
        ),
        "event_bookings": table(
            economics.with_customer, "bookings", EagerInput("customer_identity")
        ),
        "customer_lifetime": table(
            customers.lifetime,
            SharedInput("customer_orders"),
            "order_channels",
            "ticket_bookings",
            "unified_events",
        ),
    }


def _define_marketing_tables(settings: Settings) -> TableDefinitions:
    return {
        "web_sessions": table(sessions.web_sessions, "hits", settings=settings),
        "session_channels": table(
            pick,
            "web_sessions",
            columns="session_key session_date era channel_group engaged",
        ),
        "session_landings": table(
            pick,
            "web_sessions",
            columns="session_key user_pseudo_id session_date channel_group landing_page_path original_source",
        ),
        "purchase_bridge": table(stamped_bridge, "hits", settings=settings),
        "order_channels": table(
            attribution.order_channels, "purchase_bridge", "session_channels"
        ),
        "order_metros": table(
            attribution.order_metros,
            "unified_orders",
            "unified_order_items",
            "unified_events",
        ),
        "order_attribution": table(
            attribution.order_attribution,
            "first_orders",
            EagerInput("order_channels"),
            EagerInput("order_metros"),
            "bookings",
        ),
        "daily_kpis": table(
            kpis.daily_kpis, "session_channels", "order_attribution", settings=settings
        ),
        "channel_kpis": table(
            kpis.channel_kpis,
            "session_channels",
            "flagged_orders",
            "order_channels",
            settings=settings,
        ),
        "metro_kpis": table(
            kpis.metro_kpis,
            "session_channels",
            "flagged_orders",
            "order_channels",
            "order_metros",
            settings=settings,
        ),
        "unified_ad_spend": table(
            spend.unified_spend,
            "ad_stats",
            "ad_campaigns",
            "social_spend",
            "uploaded_spend",
            settings=settings,
        ),
        "metro_spend": table(
            spend.with_metro, SharedInput("unified_ad_spend"), "geo_areas"
        ),
        "spend_pools": table(spend.pooled, "metro_spend"),
        "ad_spend_allocation": table(
            spend.allocate,
            EagerInput("spend_pools"),
            SharedInput("bookings"),
            "unified_events",
        ),
        "unallocated_ad_spend": view(spend.unallocated, "ad_spend_allocation"),
        "session_campaigns": table(
            attribution.session_campaigns, "web_sessions", "ad_clicks"
        ),
        "session_purchases": table(
            spend.session_purchases, "purchase_bridge", "flagged_orders", "bookings"
        ),
        "paid_performance": table(
            spend.paid_performance,
            "metro_spend",
            "session_campaigns",
            "session_purchases",
            settings=settings,
        ),
    }


def _define_demand_tables(settings: Settings) -> TableDefinitions:
    return {
        "sales_curve": table(
            demand.booking_curve, "event_catalog", "bookings", settings=settings
        ),
        "booking_curve": table(
            demand.booking_curve,
            "event_catalog",
            "bookings",
            SharedInput("ad_spend_allocation"),
            settings=settings,
        ),
        "pace_milestones": table(
            demand.pace_milestones, "event_catalog", "sales_curve"
        ),
        "event_outcomes": table(
            demand.event_outcomes,
            "unified_events",
            "event_bookings",
            "booking_curve",
            settings=settings,
        ),
        "event_sales": table(
            demand.event_outcomes,
            "unified_events",
            "event_bookings",
            "sales_curve",
            settings=settings,
        ),
        "event_economics": table(
            demand.with_schedule,
            "event_outcomes",
            "event_schedule",
            EagerInput("event_prices"),
        ),
        "event_peer_benchmarks": table(
            demand.peer_benchmarks, SharedInput("event_outcomes"), settings=settings
        ),
        "event_segments": table(
            sellout.event_segments,
            "linked_events",
            "event_prices",
            "event_schedule",
            "venues",
            "sales_curve",
            settings=settings,
        ),
    }


def _define_coverage_tables(settings: Settings) -> TableDefinitions:
    return {
        "bookable_inventory": table(coverage.bookable_inventory, "listings"),
        "coverage_runs": table(
            coverage.guard_runs, "listings", "bookable_inventory", settings=settings
        ),
        "sized_areas": table(
            coverage.sized_areas, "geo_areas", "metros", settings=settings
        ),
        "circle_coverage": table(
            coverage.circle_coverage,
            "bookable_inventory",
            SharedInput("sized_areas"),
            "listings",
        ),
        "uncovered_listings": table(
            coverage.uncovered_listings,
            "bookable_inventory",
            SharedInput("sized_areas"),
        ),
        "newest_inventory": view(
            coverage.of_newest_run, "bookable_inventory", "listings"
        ),
        "uncovered_now": table(
            coverage.uncovered_listings, "newest_inventory", SharedInput("sized_areas")
        ),
        "new_radii": table(
            coverage.new_radii, "uncovered_now", "metros", settings=settings
        ),
        "circle_counts": view(
            coverage.with_verdicts, "circle_coverage", "coverage_runs"
        ),
        "promotion_streaks": table(
            coverage.promotion_streaks, "circle_counts", settings=settings
        ),
        "coverage_plan": table(
            coverage.plan_actions,
            "coverage_runs",
            "sized_areas",
            "circle_coverage",
            "promotion_streaks",
            "new_radii",
            settings=settings,
        ),
    }


def _define_report_tables(settings: Settings) -> TableDefinitions:
    return {
        "recent_bridge": table(
            brief.recent_bridge, "purchase_bridge", "flagged_orders", settings=settings
        ),
        "recent_sessions": table(
            brief.recent_sessions, "web_sessions", "recent_bridge", settings=settings
        ),
        "recent_channels": view(
            attribution.order_channels, "recent_bridge", "recent_sessions"
        ),
        "recent_kpis": view(
            kpis.channel_kpis,
            "recent_sessions",
            "flagged_orders",
            "recent_channels",
            settings=settings,
        ),
        "ad_pacing": view(
            ad_reports.pacing, "ad_campaigns", "ad_stats", settings=settings
        ),
        "ad_account_totals": view(ad_reports.account_totals, "ad_pacing"),
        "ad_top_terms": view(
            ad_reports.top_search_terms, "ad_terms", settings=settings
        ),
        "brief_headline": view(brief.headline, "daily_kpis", settings=settings),
        "brief_alerts": view(brief.alerts, "brief_headline"),
        "brief_channels": view(
            brief.channel_breakdown, "daily_kpis", settings=settings
        ),
        "brief_trend": view(
            brief.trend_series, "daily_kpis", "ad_stats", settings=settings
        ),
        "brief_landing_pages": view(
            brief.top_landing_pages,
            "web_sessions",
            "purchase_bridge",
            "paid_orders",
            settings=settings,
        ),
        "brief_campaigns": view(ad_reports.movers, "ad_pacing"),
        "traffic_report": view(
            traffic.traffic_report,
            SharedInput("session_landings"),
            "hits",
            settings=settings,
        ),
    }


def _define_study_tables(settings: Settings) -> TableDefinitions:
    return {
        "session_visitors": table(
            pick,
            "web_sessions",
            columns="session_key user_pseudo_id session_start_at channel_group",
        ),
        "tracked_orders": table(
            journeys.tracked_orders, "flagged_orders", "purchase_bridge", "bookings"
        ),
        "multi_touch_attribution": table(
            journeys.multi_touch_attribution,
            SharedInput("tracked_orders"),
            SharedInput("session_visitors"),
        ),
        "funnel_hits": table(journeys.funnel_hits, "hits"),
        "checkout_funnel": table(
            journeys.checkout_funnel, "session_channels", SharedInput("funnel_hits")
        ),
        "checkout_outcomes": table(
            checkouts.checkout_outcomes,
            "shop_checkout_sessions",
            "shop_orders",
            settings=settings,
        ),
        "abandoned_checkouts": table(
            checkouts.abandoned_checkouts,
            SharedInput("checkout_outcomes"),
            "shop_orders",
            "event_prices",
        ),
        "booking_lead_times": table(
            lead_times.booking_lead_times,
            "bookings",
            "unified_events",
            settings=settings,
        ),
        "purchase_hits": table(sessions.purchase_hits, "hits"),
        "purchase_tracking_gaps": table(
            tracking.tracking_gaps,
            SharedInput("flagged_orders"),
            SharedInput("purchase_hits"),
            "purchase_bridge",
            "web_sessions",
            settings=settings,
        ),
        "market_contribution": table(
            markets.market_contribution,
            "event_outcomes",
            "venues",
            "ad_spend_allocation",
        ),
        "opportunity_register": table(
            markets.opportunity_register,
            SharedInput("event_segments"),
            settings=settings,
        ),
        "ledger_exceptions": table(
            exceptions.ledger_exceptions,
            SharedInput("customer_orders"),
            "order_payment_totals",
            "payment_order_match",
            "transfer_roots",
            "order_item_economics",
            "bookings",
            "event_catalog",
        ),
        "ledger_exceptions_by_year": view(exceptions.by_year, "ledger_exceptions"),
        "pin_verdicts": table(
            pins.compare_pins,
            "pinned_values",
            "paid_orders",
            "bookings",
            "event_catalog",
            "pace_milestones",
        ),
    }
