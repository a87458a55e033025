"""Line-item revenue for paid orders, net of discounts, refunds, disputes, fees and transfers.

Amounts stay unrounded from ``line_revenue`` through ``seat_moves``; ``item_economics`` rounds them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount, round_columns, total
from seatledger.functions.calendar import days_between
from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.operators.allocation import with_weights_from_sums, with_group_sums
from seatledger.operators.relational import aggregate, join_skewed, join_lookups_where
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging.shop import SEAT_HOLDING_STATUSES

# Amount columns that are reallocated when a seat is transferred.
SEAT_AMOUNTS = (
    "realized_revenue",
    "discount",
    "refunded_amount",
    "disputed_amount",
    "processing_fee",
)
NET_OF_RETURNS = "realized_revenue - refunded_amount - disputed_amount"
PURCHASE_ORDER_KEY = "coalesce(transfer_root_order_key, order_key)"

_ORDER_KEYS = ("order_key", "era")
_LINE_COLUMNS = ("order_item_key", "order_key", "era", "item_type", "event_key")
# A refund within half a cent of the price releases the seat; a dispute never does.
_UNREFUNDED_AMOUNT = round_amount("realized_revenue - refunded_amount")
_IS_FULLY_REFUNDED = (
    f"(realized_revenue > 0 AND (refund_by_status OR {_UNREFUNDED_AMOUNT} <= 0.005))"
)


def line_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the allocation ``weight`` and realized revenue for each line of a paid order.

    Shop discounts and service fees are order-level, so they are prorated by line value. The shop also retains
    lines superseded by a transfer, which are priced at zero. Archive discounts are already applied per line.
    """
    lines = _price_lines(items)
    return _with_revenue(lines, _build_order_headers(orders, lines))


def _price_lines(items: DataFrame) -> DataFrame:
    price_expr = "IF(era = 'current' AND status IN ('Transferred', 'Expired'), 0, coalesce(line_total, 0))"
    return items.selectExpr(
        *_LINE_COLUMNS,
        "ticket_key",
        "coalesce(quantity, 1) AS seats",
        f"{price_expr} AS price",
        "greatest(price, subtotal) AS list_value",
    )


def _build_order_headers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    headers = orders.selectExpr(
        *_ORDER_KEYS,
        "business_date AS purchase_date",
        "status AS order_status",
        "gross_revenue AS order_total",
        "refunded_amount AS shop_refunded",
        "coalesce(discount, 0) AS order_discount",
        "coalesce(service_fee, 0) AS order_service_fee",
    )
    has_priced_ticket = (
        "count_if(item_type = 'ticket' AND price > 0) > 0 AS order_has_priced_ticket"
    )
    return with_group_sums(
        headers,
        lines,
        _ORDER_KEYS,
        "price",
        f"{total('price')} AS order_price",
        has_priced_ticket,
    )


def _with_revenue(lines: DataFrame, headers: DataFrame) -> DataFrame:
    capped_discount = "least(order_discount, greatest(order_price, 0))"
    return with_weights_from_sums(lines, headers, _ORDER_KEYS, "price").selectExpr(
        "* EXCEPT (price, order_price, order_discount, order_service_fee)",
        f"list_value - price + weight * {capped_discount} AS discount",
        "weight * order_service_fee AS service_fee",
        f"price + weight * (order_service_fee - {capped_discount}) AS realized_revenue",
        f"order_price + order_service_fee - {capped_discount} AS order_realized",
    )


def line_deductions(
    items: DataFrame,
    orders: DataFrame,
    totals: DataFrame,
    tickets: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extend ``line_revenue`` with prorated refunds, disputes and processing fees, and a cancellation flag.

    For archive orders marked refunded with no processor refund, only the undisputed amount counts as refunded,
    so a lost dispute is not deducted twice. Paid orders with no matching charge get an estimated fee.

    Payments are joined to the order headers, and the ticket lookup applies only to lines with a ``ticket_key``,
    so archive lines are shuffled only once.
    """
    released_tickets = tickets.filter(f"NOT {is_in('status', SEAT_HOLDING_STATUSES)}")
    released_tickets = released_tickets.selectExpr("ticket_key", "true AS released")
    payments = totals.select("order_key", "fees", "refunded", "disputed", "has_charge")
    lines = _price_lines(items)
    headers = (
        _build_order_headers(orders, lines)
        .join(payments, "order_key", "left")
        .fillna(0, ["fees", "refunded", "disputed"])
    )
    joined = _with_revenue(
        join_lookups_where(
            lines, "ticket_key IS NOT NULL", {"ticket_key": released_tickets}
        ),
        headers,
    )
    estimated_fee = f"{literal(settings.estimated_fee_rate)} * order_realized + {literal(settings.estimated_fee_fixed)}"
    order_fee = f"CASE fee_source WHEN 'actual' THEN fees WHEN 'estimated' THEN {estimated_fee} ELSE 0 END"
    return joined.selectExpr(
        "* EXCEPT (fees, refunded, disputed, has_charge, released)",
        "weight * disputed AS disputed_amount",
        "era = 'legacy' AND order_status = 'refunded' AND refunded <= 0 AS refund_by_status",
        """IF(refund_by_status, greatest(realized_revenue - disputed_amount, 0),
            weight * IF(era = 'legacy', refunded, shop_refunded)) AS refunded_amount""",
        f"{first_matching_label({'actual': 'has_charge', 'estimated': 'order_total > 0'}, 'none')} AS fee_source",
        f"weight * {order_fee} AS processing_fee",
        f"IF(era = 'current', released IS NOT NULL, {_IS_FULLY_REFUNDED}) AS is_cancelled",
    )


def seat_moves(routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate the root line's amounts to each transfer route in proportion to the seats transferred."""
    root_lines = lines.withColumnRenamed("order_item_key", "root_item_key")
    return join_skewed(routes, root_lines, "root_item_key", "inner").selectExpr(
        *routes.columns,
        "fee_source",
        "refund_by_status",
        *(f"{amount} / seats * seats_moved AS {amount}" for amount in SEAT_AMOUNTS),
    )


def item_economics(
    lines: DataFrame,
    seat_holdings: DataFrame,
    seat_transfers: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply transfers to each paid line and split its net revenue between the platform and the instructor.

    Revenue is reallocated to the destination line, because the instructor of the class attended earns it.
    A transfer line's own price was never paid and is ignored.
    """
    kind_conditions = {
        "transfer_in": "seats_held > 0",
        "transfer_superseded": "is_transfer",
        "unpaid_zero_total": "is_unpaid",
    }
    retained_fraction = "IF(moved.seats IS NULL, 1, (seats - moved.seats) / seats)"
    adjusted_lines = _with_transfers(lines, seat_holdings, seat_transfers).selectExpr(
        f"* EXCEPT (seats, fee_source, refund_by_status, {', '.join(SEAT_AMOUNTS)})",
        "IF(is_transfer, seats_held, seats - coalesce(moved.seats, 0)) AS seats",
        "NOT is_transfer AND moved.seats <=> seats AS fully_moved",
        "IF(is_transfer, coalesce(moved.fee_source, 'none'), fee_source) AS fee_source",
        "moved.refund_by_status IS TRUE AS refund_by_status",
        *(
            f"IF(is_transfer, coalesce(moved.{name}, 0), {name} * {retained_fraction}) AS {name}"
            for name in SEAT_AMOUNTS
        ),
    )
    net_expr = f"({NET_OF_RETURNS} - processing_fee)"
    transfer_cancelled = (
        f"seats <= 0 OR order_status = 'refunded' OR {_IS_FULLY_REFUNDED}"
    )
    return adjusted_lines.selectExpr(
        *_LINE_COLUMNS,
        "purchase_date",
        f"{first_matching_label(kind_conditions, 'purchase')} AS booking_kind",
        "transfer_root_order_key",
        "seats",
        "fully_moved",
        "fee_source",
        f"IF(is_transfer, {transfer_cancelled}, is_cancelled AND NOT fully_moved) AS is_cancelled",
        *round_columns(*SEAT_AMOUNTS, "service_fee"),
        f"{round_amount(net_expr)} AS net_distributable",
        f"{round_amount(f'{literal(settings.platform_rate)} * {net_expr}')} AS platform_share",
        f"{round_amount(f'{literal(settings.instructor_rate)} * {net_expr}')} AS instructor_share",
    )


def _with_transfers(
    lines: DataFrame, seat_holdings: DataFrame, seat_transfers: DataFrame
) -> DataFrame:
    """Add each line's transfer root, if any, and a ``moved`` struct of its inbound or outbound transfer totals.

    ``is_unpaid`` flags lines of orders that look like transfers but have no root. All lookups are keyed by
    ``order_item_key`` before joining, so the many lines with no transfers are shuffled only once.
    """
    holdings_with_root = seat_holdings.filter("root_order_key IS NOT NULL")
    transfer_roots = holdings_with_root.selectExpr(
        "order_item_key", "root_order_key AS transfer_root_order_key", "seats_held"
    )
    zero_total_lines = lines.filter(
        "era = 'legacy' AND order_total = 0 AND order_has_priced_ticket"
    )
    unpaid_lines = join_skewed(
        zero_total_lines,
        holdings_with_root.select("order_key").distinct(),
        "order_key",
        "left_anti",
    )
    sum_exprs = ", ".join(f"{total(amount)} AS {amount}" for amount in SEAT_AMOUNTS)
    transfer_totals = aggregate(
        seat_transfers.selectExpr(
            "*", "explode(array(transfer_item_key, root_item_key)) AS order_item_key"
        ),
        ["order_item_key"],
        f"""struct(sum(seats_moved) AS seats, min(fee_source) AS fee_source,
            bool_or(refund_by_status) AS refund_by_status, {sum_exprs}) AS moved""",
    )
    return (
        lines.join(transfer_roots, "order_item_key", "left")
        .join(
            unpaid_lines.selectExpr("order_item_key", "true AS is_unpaid"),
            "order_item_key",
            "left",
        )
        .join(transfer_totals, "order_item_key", "left")
        .selectExpr("*", "seats_held IS NOT NULL AS is_transfer")
    )


def bookings(economics: DataFrame, events: DataFrame) -> DataFrame:
    """Return ticket lines with their booking lead time and net seats. ``sale_date`` is capped at the event date."""
    tickets = economics.filter("item_type = 'ticket'")
    return join_skewed(
        tickets, events.select("event_key", "event_date"), "event_key"
    ).selectExpr(
        "*",
        "least(purchase_date, event_date) AS sale_date",
        f"{days_between('purchase_date', 'event_date')} AS days_before_event",
        "IF(is_cancelled, 0, seats) AS net_seats",
    )


def with_customer(booking_lines: DataFrame, identity: DataFrame) -> DataFrame:
    return join_skewed(
        booking_lines, identity.select("order_key", "customer_hash"), "order_key"
    )
