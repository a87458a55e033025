"""Seat transfers in the archive.

The legacy shop recorded a seat transfer to another event as a zero-total order whose parent is the previous
order. A seat may be transferred several times; the root of the chain is the original paid order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from seatledger.operators.forest import with_root_ancestor
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.operators.running import allocate_fifo, with_running_totals
from seatledger.settings import DEFAULTS, Settings


def transfer_orders(archive_orders: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Return paid zero-total orders that have a parent order and a ticket line with a positive total."""
    ticket_order_keys = (
        archive_lines.filter("product_kind = 'ticket' AND line_total > 0")
        .select("order_key")
        .distinct()
    )
    candidates = archive_orders.filter(
        "is_paid AND total = 0 AND parent_order_key IS NOT NULL"
    )
    return candidates.join(ticket_order_keys, "order_key").selectExpr(
        "order_key",
        "order_id",
        "parent_order_key",
        "coalesce(paid_at, created_at) AS transferred_at",
    )


def transfer_roots(
    transfers: DataFrame, archive_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each transfer's ``root_order_key`` and ``depth``; both are null if the chain is broken, cyclic or too deep."""
    purchases = archive_orders.filter("is_paid AND total > 0").selectExpr(
        "order_key AS ancestor", "order_key AS root_order_key"
    )
    with_ancestors = with_root_ancestor(
        transfers, "order_key", "parent_order_key", settings.max_transfer_depth
    )
    return join_skewed(with_ancestors, purchases, "ancestor").selectExpr(
        *transfers.columns,
        "root_order_key",
        "IF(root_order_key IS NULL, NULL, depth) AS depth",
    )


def with_transfer_flag(orders: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag orders that only transfer a previously purchased seat. Transfers without a root count as regular orders."""
    root_lookup = roots.selectExpr(
        "order_key", "root_order_key AS transfer_root_order_key"
    )
    joined = orders.join(root_lookup, "order_key", "left")
    return joined.selectExpr("*", "transfer_root_order_key IS NOT NULL AS is_transfer")


def seat_holds(roots: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Return the ticket lines of transfers with the number of seats each still holds.

    A transfer superseded by a child transfer holds no seats. The root order's seats are allocated to the
    remaining transfers, latest first, until none are left.
    """
    tickets = _select_ticket_lines(archive_lines)
    purchased_seats = aggregate(
        tickets, ["order_key AS root_order_key"], "sum(seats) AS seats_bought"
    )
    superseded = roots.selectExpr(
        "parent_order_key AS order_key", "root_order_key", "true AS moved_on"
    ).distinct()
    orders = join_skewed(
        roots.join(superseded, ["order_key", "root_order_key"], "left"),
        purchased_seats,
        "root_order_key",
    )
    lines = join_skewed(tickets, orders, "order_key", "inner").selectExpr(
        "*", "root_order_key IS NOT NULL AND moved_on IS NULL AS contends"
    )
    ranked = with_running_totals(
        lines,
        ["root_order_key", "contends"],
        [desc("transferred_at"), desc("order_id"), "order_item_key"],
        {"lines_ahead": "1", "seats_ahead": "seats"},
    )
    seats_held_expr = "IF(seats_bought IS NULL, seats, greatest(least(seats_bought - seats_ahead, seats), 0))"
    return ranked.selectExpr(
        *tickets.columns,
        "root_order_key",
        "depth",
        "transferred_at",
        "IF(contends, lines_ahead + 1, NULL) AS hold_rank",
        f"IF(contends, {seats_held_expr}, 0) AS seats_held",
        "root_order_key IS NOT NULL AND seats_held = 0 AS is_superseded",
    )


def seat_transfers(holds: DataFrame, items: DataFrame) -> DataFrame:
    """Add the destination ``event_key`` to each transfer line."""
    return holds.join(
        items.filter("era = 'legacy'").select("order_item_key", "event_key"),
        "order_item_key",
    )


def seat_routes(holds: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Return the number of seats allocated to each transfer line from each ticket line of its root order."""
    demand = holds.filter("seats_held > 0").selectExpr(
        "root_order_key",
        "order_item_key AS item",
        "hold_rank AS turn",
        "seats_held AS units",
    )
    tickets = _select_ticket_lines(archive_lines).selectExpr(
        "order_key AS root_order_key",
        "order_item_key AS item",
        "0L AS turn",
        "seats AS units",
    )
    supply = join_skewed(
        tickets, demand.select("root_order_key").distinct(), "root_order_key", "inner"
    )
    return allocate_fifo(supply, demand, "root_order_key").selectExpr(
        "taker AS transfer_item_key",
        "giver AS root_item_key",
        "root_order_key",
        "units AS seats_moved",
    )


def _select_ticket_lines(archive_lines: DataFrame) -> DataFrame:
    tickets = archive_lines.filter("product_kind = 'ticket'")
    return tickets.selectExpr(
        "order_item_key", "order_key", "coalesce(quantity, 1) AS seats"
    )
