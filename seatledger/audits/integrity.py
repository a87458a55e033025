"""Row-level, referential integrity and coverage checks for the core tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from seatledger.audits.rules import (
    find_orphan_rows,
    check_metric,
    check_pass_rates,
    repeated_keys,
    find_violations,
)
from seatledger.functions.amounts import within_tolerance, round_amount, total
from seatledger.functions.pseudonyms import SURROGATE_PREFIX
from seatledger.functions.sql import between, is_in, literal
from seatledger.models.economics import PURCHASE_ORDER_KEY
from seatledger.models.orders import AMOUNT_COLLECTED
from seatledger.models.sessions import is_phantom_referral
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    union_with_label,
    union_by_name,
)
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging import archive

# These rules flag anomalies in the source data. Violating any other row-level rule means a table is incorrect.
WARNING_RULES = ("fee_implausible", "fee_still_estimated")

_CHARGE_KEYS = (
    "checkout_session_key",
    "order_number",
    "legacy_order_id",
    "order_ref",
    "adhoc_key",
)
# Charges before this date have no email address.
_IDENTIFIABLE_SINCE = date(2019, 1, 1)


def _is_settled(date_col: str, settings: Settings) -> str:
    """Build a SQL predicate for dates old enough that the payment processor has had time to report their charges."""
    return f"{date_col} < {literal(settings.days_ago(settings.settlement_days))}"


def order_violations(orders: DataFrame) -> DataFrame:
    return find_violations(
        orders,
        "order_key",
        {"net_outside_gross": "net_revenue NOT BETWEEN 0 AND gross_revenue"},
    )


def line_violations(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find lines or bookings whose shares do not sum to net, or whose fee is implausible or estimated after settlement."""
    is_fee_too_high = "processing_fee > realized_revenue AND realized_revenue > 1"
    is_fee_negative = "processing_fee < -0.01 AND fee_source != 'actual'"
    is_fee_estimated = (
        "item_type = 'ticket' AND era = 'current' AND fee_source = 'estimated'"
    )
    failure_conditions = {
        "shares_off": f"NOT {within_tolerance('platform_share + instructor_share', 'net_distributable')}",
        "fee_implausible": f"{is_fee_too_high} OR {is_fee_negative}",
        "fee_still_estimated": f"{is_fee_estimated} AND {_is_settled('purchase_date', settings)}",
    }
    return find_violations(lines, "order_item_key", failure_conditions)


def session_violations(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    is_direct = "(source <=> '(direct)')"
    has_direct_mismatch = f"{is_direct} != (campaign <=> '(direct)') OR medium = '(none)' AND NOT {is_direct}"
    failure_conditions = {
        "phantom_left": is_phantom_referral("source", settings),
        "phantom_inconsistent": f"is_phantom AND ({has_direct_mismatch})",
    }
    return find_violations(sessions, "session_key", failure_conditions)


def find_row_violations(
    orders: DataFrame,
    economics: DataFrame,
    sessions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all row-level violations in orders, lines and sessions, with their severity."""
    violations = union_by_name(
        order_violations(orders),
        line_violations(economics, settings),
        session_violations(sessions, settings),
    )
    return violations.selectExpr(
        "*", f"IF({is_in('check_name', WARNING_RULES)}, 'warn', 'error') AS severity"
    )


def imported_twice(events: DataFrame) -> DataFrame:
    """Find archive events that map to more than one shop event."""
    return repeated_keys(events.filter("legacy_id IS NOT NULL"), ["legacy_id"])


def broken_booking_links(
    bookings: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find bookings that reference an unknown event or purchase order, and current-era bookings with no event key."""
    booking_keys = bookings.selectExpr(
        "order_item_key AS row_key",
        "era",
        "event_key",
        f"{PURCHASE_ORDER_KEY} AS order_key",
    )
    missing_event_key = booking_keys.filter("era = 'current' AND event_key IS NULL")
    violations = {
        "booking_event": find_orphan_rows(booking_keys, "event_key", events).selectExpr(
            "row_key", "event_key AS other_key"
        ),
        "booking_order": find_orphan_rows(booking_keys, "order_key", orders).selectExpr(
            "row_key", "order_key AS other_key"
        ),
        "booking_without_event": missing_event_key.select("row_key"),
    }
    return union_with_label("check_name", violations)


def tickets_without_event(tickets: DataFrame, events: DataFrame) -> DataFrame:
    orphans = find_orphan_rows(tickets, "event_key", events)
    return orphans.selectExpr(
        "'ticket_event' AS check_name",
        "ticket_key AS row_key",
        "event_key AS other_key",
    )


def orders_in_both_shops(orders: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Find double-counted orders: webapp orders that reference an archive order also present in ``orders``."""
    webapp_orders = shop_orders.filter(
        "source = 'webapp' AND legacy_order_id IS NOT NULL"
    ).selectExpr(
        "order_key AS row_key",
        f"{archive.order_key('trim(legacy_order_id)')} AS other_key",
    )
    legacy_orders = orders.filter("era = 'legacy'").selectExpr("order_key AS other_key")
    duplicates = join_skewed(webapp_orders, legacy_orders, "other_key", "left_semi")
    return duplicates.selectExpr(
        "'order_in_both_shops' AS check_name", "row_key", "other_key"
    )


def coverage_rates(
    orders: DataFrame,
    totals: DataFrame,
    bookings: DataFrame,
    transactions: DataFrame,
    lines: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Check yearly or monthly match and resolution rates against thresholds. ``orders`` must include customer columns."""

    def period_keys(unit: str, date_col: str) -> list[str]:
        return ["era", f"trunc({date_col}, '{unit}') AS period_start"]

    chargeable_orders = orders.filter(
        f"gross_revenue > 0 AND {_is_settled('business_date', settings)}"
    )
    order_payments = chargeable_orders.join(totals, "order_key", "left")
    bookings_with_fee = bookings.filter(
        f"fee_source != 'none' AND {_is_settled('purchase_date', settings)}"
    )
    identifiable_orders = orders.filter(
        f"business_date >= {literal(_IDENTIFIABLE_SINCE)}"
    )
    charges = transactions.filter("txn_type = 'charge'").selectExpr("*", "'all' AS era")
    line_totals = aggregate(
        lines, ["order_key"], f"{total(round_amount('realized_revenue'))} AS realized"
    )
    order_revenue = orders.filter("era = 'current'").join(line_totals, "order_key")

    has_actual_fee = "fee_source = 'actual'"
    is_resolved = f"NOT startswith(customer_hash, '{SURROGATE_PREFIX}')"
    has_join_key = f"coalesce({', '.join(_CHARGE_KEYS)}) IS NOT NULL"
    totals_match = within_tolerance("realized", AMOUNT_COLLECTED)
    checks = {
        "orders_matched": check_pass_rates(
            order_payments, period_keys("year", "business_date"), "has_charge"
        ),
        "fees_actual": check_pass_rates(
            bookings_with_fee, period_keys("year", "purchase_date"), has_actual_fee
        ),
        "identity_resolved": check_pass_rates(
            identifiable_orders, period_keys("year", "business_date"), is_resolved
        ),
        "charges_keyed": check_pass_rates(
            charges, period_keys("year", "created_at"), has_join_key, percent=97
        ),
        "fees_actual_monthly": check_pass_rates(
            bookings_with_fee.filter("era = 'current'"),
            period_keys("month", "purchase_date"),
            has_actual_fee,
            98,
            50,
        ),
        "totals_agree": check_pass_rates(
            order_revenue, period_keys("month", "business_date"), totals_match, 98, 50
        ),
    }
    return union_with_label("check_name", checks)


def metric_bounds(
    orders: DataFrame, kpis: DataFrame, customers: DataFrame
) -> DataFrame:
    """Check that key metrics are within expected ranges. A failure indicates a broken source or join."""
    last_archive_year = orders.filter("era = 'legacy' AND year(business_date) = 2025")
    ticket_revenue = total("gross_revenue", "order_type = 'ticket'")
    current_orders = orders.filter("era = 'current'")
    cross_era_count = aggregate(
        customers, [], "CAST(count_if(size(eras_seen) = 2) AS DOUBLE) AS metric_value"
    )
    checks = {
        "legacy_ticket_share": check_metric(
            last_archive_year,
            f"try_divide({ticket_revenue}, {total('gross_revenue')})",
            "(metric_value BETWEEN 0.6 AND 0.95) IS NOT FALSE",
        ),
        "both_eras": check_metric(kpis, "count(DISTINCT era)", "metric_value = 2"),
        "current_orders": check_metric(current_orders, "count(*)", "metric_value > 0"),
        # Low customer overlap between eras would indicate that the two shops hash email addresses differently.
        "cross_era_customers": cross_era_count.withColumn(
            "orders", current_orders.selectExpr("count(*)").scalar()
        ).selectExpr("metric_value", "metric_value >= 500 OR orders < 1000 AS passed"),
    }
    return union_with_label("check_name", checks)


def recent_variances(
    reconciliation: DataFrame, settings: Settings, days: int = 30
) -> DataFrame:
    """Return flagged days within the lookback window, excluding today because its data is incomplete."""
    is_recent = between("business_date", settings.days_ago(days), settings.days_ago(1))
    flagged_days = reconciliation.filter(f"flagged AND {is_recent}")
    return flagged_days.select(
        "business_date", "orders_amount", "charged_amount", "variance_pct"
    )
