"""Reconciliation checks that allocation and aggregation preserve monetary amounts, seat counts and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import (
    within_tolerance,
    sum_money,
    round_amount,
    tally,
    total,
)
from seatledger.models.economics import PURCHASE_ORDER_KEY, SEAT_AMOUNTS
from seatledger.models.journeys import ATTRIBUTION_MODELS
from seatledger.models.orders import AMOUNT_COLLECTED, IS_PAID_SHOP_ORDER
from seatledger.operators.ranking import build_crosswalk
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    union_with_label,
    merge_metrics_by_key,
    create_local_table,
    union_by_name,
)
from seatledger.staging import archive

_CURRENT = "era = 'current'"
_LEGACY = "era = 'legacy'"
# Maps each measure to (order filter, line-level total, expected order-level amount).
_ORDER_MEASURES = {
    "discount": (
        _CURRENT,
        "lines.discount",
        "least(coalesce(discount, 0), greatest(list_value, 0))",
    ),
    "service_fee": (_CURRENT, "lines.service_fee", "coalesce(service_fee, 0)"),
    "shop_refund": (_CURRENT, "lines.refunded_amount", "refunded_amount"),
    "realized_total": (_CURRENT, "lines.realized_revenue", AMOUNT_COLLECTED),
    "processor_refund": (
        f"{_LEGACY} AND refunded > 0",
        "lines.refunded_amount",
        "refunded",
    ),
    "status_refund": (
        f"{_LEGACY} AND coalesce(refunded, 0) <= 0 AND status = 'refunded'",
        "lines.refunded_amount",
        "greatest(lines.realized_revenue - lines.disputed_amount, 0)",
    ),
    "fee": ("has_charge", "lines.processing_fee", "fees"),
    "dispute": ("disputed IS NOT NULL", "lines.disputed_amount", "disputed"),
}
_DEDUCTIONS = " + ".join(
    round_amount(name)
    for name in ("refunded_amount", "disputed_amount", "processing_fee")
)


def order_money(
    economics: DataFrame, lines: DataFrame, orders: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compare ``allocated`` and ``expected`` amounts per measure and purchase order, including its transfers."""
    sum_exprs = ", ".join(
        f"{total(column)} AS {column}" for column in (*SEAT_AMOUNTS, "service_fee")
    )
    allocated = aggregate(
        economics,
        [f"{PURCHASE_ORDER_KEY} AS order_key"],
        f"struct({sum_exprs}) AS lines",
    )
    list_values = aggregate(
        lines, ["order_key"], f"{total('list_value')} AS list_value"
    )
    joined = (
        allocated.join(orders, "order_key")
        .join(list_values, "order_key", "left")
        .join(totals, "order_key", "left")
    )
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in _ORDER_MEASURES.items()
    )
    comparisons = joined.selectExpr(
        "order_key",
        f"stack({len(_ORDER_MEASURES)}, {stack_args}) AS (measure, applies, allocated, expected)",
    )
    return comparisons.filter("applies").selectExpr(
        "* EXCEPT (applies)", f"{within_tolerance('allocated', 'expected')} AS passed"
    )


def summarize_order_amounts(comparisons: DataFrame) -> DataFrame:
    """Summarize ``order_money`` results per measure, including measures with no applicable orders."""
    measures = create_local_table(
        comparisons.sparkSession,
        [(name,) for name in _ORDER_MEASURES],
        "measure string",
    )
    summary = aggregate(
        comparisons,
        ["measure"],
        "count(*) AS orders_checked",
        "count_if(NOT passed) AS orders_failed",
        f"{sum_money('allocated')} AS allocated",
        f"{sum_money('expected')} AS expected",
    )
    return merge_metrics_by_key(["measure"], measures, summary)


def reconcile_payments(
    totals: DataFrame, control_totals: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Reconcile matched totals with the processor's control totals for each order referenced by a successful charge.

    Order numbers are resolved against paid shop orders.
    """
    paid_orders = shop_orders.filter(IS_PAID_SHOP_ORDER).selectExpr(
        "order_number AS number", "order_key"
    )
    with_number = control_totals.selectExpr(
        "*", "IF(ref_kind = 'order_number', order_ref, NULL) AS number"
    )
    expected = join_skewed(
        with_number, build_crosswalk(paid_orders, "number", "order_key"), "number"
    ).selectExpr(
        "ref_kind",
        "order_ref",
        f"IF(ref_kind = 'legacy_id', {archive.order_key('order_ref')}, order_key) AS order_key",
        "fees AS stated_fees",
        "refunded AS stated_refunded",
    )
    matched = totals.selectExpr(
        "order_key", "fees AS matched_fees", "refunded AS matched_refunded"
    )
    passed_expr = f"({within_tolerance('stated_fees', 'matched_fees')} AND {within_tolerance('stated_refunded', 'matched_refunded')}) IS TRUE"
    return join_skewed(expected, matched, "order_key").selectExpr(
        *expected.columns,
        "matched_fees",
        "matched_refunded",
        f"{passed_expr} AS passed",
    )


def transfer_balance(
    economics: DataFrame, holds: DataFrame, archive_lines: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile each root order's seats and amounts before and after transfers; ``lines`` has the source deductions."""
    root_keys = (
        holds.filter("root_order_key IS NOT NULL").select("root_order_key").distinct()
    )

    def aggregate_by_root(
        rows: DataFrame, root_key_expr: str, *agg_exprs: str
    ) -> DataFrame:
        keyed = rows.selectExpr("*", f"{root_key_expr} AS root_order_key")
        return aggregate(
            join_skewed(keyed, root_keys, "root_order_key", "inner"),
            ["root_order_key"],
            *agg_exprs,
        )

    source_totals = aggregate_by_root(
        archive_lines.selectExpr("*", "product_kind = 'ticket' AS is_ticket"),
        "order_key",
        "count_if(is_ticket) AS ticket_lines",
        f"{tally('coalesce(quantity, 1)', 'is_ticket')} AS seats_bought",
        f"{sum_money('line_total')} AS source_revenue",
    )
    source_deductions = aggregate_by_root(
        lines, "order_key", f"{sum_money(_DEDUCTIONS)} AS source_deductions"
    )
    is_original_ticket = "transfer_root_order_key IS NULL AND item_type = 'ticket'"
    model_totals = aggregate_by_root(
        economics,
        PURCHASE_ORDER_KEY,
        f"{tally('seats', is_original_ticket)} AS seats_kept",
        f"{tally('seats', 'transfer_root_order_key IS NOT NULL')} AS seats_held",
        "count_if(seats < 0) AS negative_lines",
        f"{sum_money('realized_revenue')} AS modelled_revenue",
        f"{sum_money(_DEDUCTIONS)} AS modelled_deductions",
    )
    pass_conditions = (
        within_tolerance("source_revenue", "modelled_revenue"),
        within_tolerance("source_deductions", "modelled_deductions"),
        "negative_lines = 0",
        "(ticket_lines = 0 OR seats_kept + seats_held = seats_bought)",
    )
    return merge_metrics_by_key(
        ["root_order_key"], source_totals, source_deductions, model_totals
    ).selectExpr(
        "* EXCEPT (ticket_lines, negative_lines)",
        f"{' AND '.join(pass_conditions)} AS passed",
    )


def daily_spend_balance(downstream: DataFrame, upstream: DataFrame) -> DataFrame:
    """Reconcile daily ``spend`` between a table and its upstream source."""
    daily_totals = merge_metrics_by_key(
        ["report_date"],
        aggregate(upstream, ["report_date"], f"{sum_money('spend')} AS upstream"),
        aggregate(downstream, ["report_date"], f"{sum_money('spend')} AS downstream"),
    )
    return daily_totals.selectExpr(
        "*", f"{within_tolerance('upstream', 'downstream')} AS passed"
    )


def platform_spend_balance(
    spend: DataFrame, search_stats: DataFrame, social_stats: DataFrame
) -> DataFrame:
    """Reconcile core spend with the ad platform reports. A campaign without a snapshot causes a discrepancy."""
    reports = {
        "google": search_stats.selectExpr("report_date", "cost_micros / 1E6 AS spend"),
        "meta": social_stats,
    }
    checks = {
        f"{platform}_to_core": daily_spend_balance(
            spend.filter(f"platform = '{platform}'"), report
        )
        for platform, report in reports.items()
    }
    return union_with_label("check_name", checks)


def reconcile_spend(
    spend: DataFrame,
    search_stats: DataFrame,
    social_stats: DataFrame,
    allocation: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Reconcile daily spend from platform reports to the core table, and from there to the allocation and mart."""
    downstream_checks = {
        "core_to_allocation": daily_spend_balance(allocation, spend),
        "core_to_mart": daily_spend_balance(performance, spend),
    }
    return union_by_name(
        platform_spend_balance(spend, search_stats, social_stats),
        union_with_label("check_name", downstream_checks),
    )


def kpi_totals(
    kpis: DataFrame, sessions: DataFrame, orders: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Reconcile the KPI mart with its fact tables. ``orders`` must include ``is_transfer``."""
    purchases = orders.filter("NOT is_transfer")
    return _reconcile_totals(
        _compute_named_aggregates(
            kpis,
            "rollup_value",
            kpi_sessions="sum(sessions)",
            kpi_orders="sum(orders)",
            kpi_ticket_orders="sum(channel_ticket_orders)",
            kpi_net_revenue=sum_money("net_revenue"),
            kpi_platform_share=sum_money("platform_share"),
        ),
        _compute_named_aggregates(sessions, "fact_value", kpi_sessions="count(*)"),
        _compute_named_aggregates(
            purchases,
            "fact_value",
            kpi_orders="count(*)",
            kpi_ticket_orders="count_if(order_type = 'ticket')",
            kpi_net_revenue=sum_money("net_revenue"),
        ),
        _compute_named_aggregates(
            bookings, "fact_value", kpi_platform_share=sum_money("platform_share")
        ),
        _compute_named_aggregates(
            kpis,
            "allowance",
            kpi_net_revenue="0.01",
            kpi_platform_share="0.01 * count(DISTINCT business_date)",
        ),
    )


def event_totals(outcomes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reconcile event totals with bookings that have an event key. Bookings for unknown events cause a discrepancy."""
    amount_exprs = {
        "event_revenue": sum_money("realized_revenue"),
        "event_platform_share": sum_money("platform_share"),
    }
    return _reconcile_totals(
        _compute_named_aggregates(
            outcomes, "rollup_value", event_seats="sum(seats_sold)", **amount_exprs
        ),
        _compute_named_aggregates(
            bookings.filter("event_key IS NOT NULL"),
            "fact_value",
            event_seats="sum(net_seats)",
            **amount_exprs,
        ),
        create_local_table(
            outcomes.sparkSession,
            [(name, 1.0) for name in amount_exprs],
            "check_name string, allowance double",
        ),
    )


def curve_closure(
    curve: DataFrame, events: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compare the count of dated events with the count whose booking curve ends at their total booked seats."""
    final_snapshots = curve.filter("days_until_event = 0").selectExpr(
        "event_key", "snapshot_date", "cumulative_seats"
    )
    booked_seats = aggregate(bookings, ["event_key"], "sum(net_seats) AS booked")
    dated_events = events.filter("event_date IS NOT NULL").select(
        "event_key", "event_date"
    )
    is_reconciled = (
        "snapshot_date = event_date AND cumulative_seats = coalesce(booked, 0)"
    )
    counts = aggregate(
        dated_events.join(final_snapshots, "event_key", "left").join(
            booked_seats, "event_key", "left"
        ),
        [],
        f"CAST(count_if({is_reconciled}) AS DOUBLE) AS rollup_value",
        "CAST(count(*) AS DOUBLE) AS fact_value",
    )
    return counts.selectExpr(
        "'curve_closes' AS check_name", "*", "rollup_value = fact_value AS passed"
    )


def _compute_named_aggregates(
    rows: DataFrame, value_col: str, **agg_exprs: str
) -> DataFrame:
    """Compute table-wide aggregates and return one row per aggregate name."""
    map_args = ", ".join(
        f"'{name}', CAST({expr} AS DOUBLE)" for name, expr in agg_exprs.items()
    )
    return aggregate(rows, [], f"map({map_args}) AS figures").selectExpr(
        f"explode(figures) AS (check_name, {value_col})"
    )


def _reconcile_totals(*metric_dfs: DataFrame) -> DataFrame:
    passed_expr = within_tolerance("rollup_value", "fact_value", "allowance")
    return merge_metrics_by_key(["check_name"], *metric_dfs).selectExpr(
        "* EXCEPT (allowance)", f"{passed_expr} AS passed"
    )


def attribution_balance(attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """Check that channel credits sum to the order count and amounts for each day and attribution model."""
    keys = ["business_date", "model"]
    measures = ("orders", "net_revenue", "platform_share")
    orders_by_model = orders.selectExpr(
        "*", "1 AS orders", f"explode(array{ATTRIBUTION_MODELS}) AS model"
    )
    metric_dfs = (
        aggregate(
            df,
            keys,
            *(f"{total(measure)} AS {prefix}_{measure}" for measure in measures),
        )
        for prefix, df in (("credited", attributed), ("placed", orders_by_model))
    )
    passed_expr = " AND ".join(
        within_tolerance(f"credited_{measure}", f"placed_{measure}")
        for measure in measures
    )
    return merge_metrics_by_key(keys, *metric_dfs).selectExpr(
        "*", f"{passed_expr} AS passed"
    )
