"""Stage the shop's change log into one typed table per entity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.functions.text import (
    as_boolean,
    as_date,
    as_dollars,
    as_instant,
    as_integer,
    as_lower,
    as_number,
    as_text,
)
from seatledger.operators.json_objects import scalar, with_parsed_json
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import aggregate, union_by_name

RECORD_KEYS = ("entity", "record_key")
LATEST_VERSION_ORDER = "updated_at DESC, loaded_at DESC"

IS_NATIVE_ORDER = "source = 'webapp'"
IS_IMPORTED_ORDER = "source = 'wordpressImport'"
PAID_STATUSES = ("Paid", "Partial Refund", "Refunded")
SEAT_HOLDING_STATUSES = ("Active", "Paid", "Used")

# The payload field that holds each entity's primary key.
KEY_FIELDS = {
    "orders": "orderKey",
    "order_items": "orderItemKey",
    "tickets": "ticketKey",
    "refunds": "refundKey",
    "promo_redemptions": "redemptionKey",
    "gift_cards": "giftCardKey",
    "gift_card_transactions": "transactionKey",
    "checkout_sessions": "checkoutSessionKey",
    "events": "eventKey",
    "venues": "venueKey",
    "metros": "metroKey",
    "instructors": "instructorKey",
}
DIMENSIONS = ("events", "venues", "metros", "instructors")
LEDGERS = (
    "promo_redemptions",
    "gift_cards",
    "gift_card_transactions",
    "checkout_sessions",
)

# Column mappings per entity: output column -> (source payload field, parser).
COLUMNS: dict[str, dict[str, tuple[str, Callable[[str], str]]]] = {
    "orders": {
        "order_number": ("orderNumber", as_text),
        "status": ("status", as_text),
        "source": ("source", as_text),
        "currency": ("currency", as_text),
        "promo_code": ("promoCode", as_text),
        "affiliate_key": ("affiliateKey", as_text),
        "member_key": ("memberKey", as_text),
        "customer_hash": ("customerHash", as_text),
        "billing_city": ("billingCity", as_text),
        "billing_state": ("billingState", as_text),
        "billing_zip": ("billingZip", as_text),
        "legacy_order_id": ("wordpressOrderId", as_text),
        "checkout_session_key": ("checkoutSessionKey", as_lower),
        "processor_checkout_id": ("stripeCheckoutSessionId", as_text),
        "created_at": ("createdAt", as_instant),
        "paid_at": ("paidAt", as_instant),
        "subtotal": ("subtotalCents", as_dollars),
        "discount": ("discountCents", as_dollars),
        "service_fee": ("serviceFeeCents", as_dollars),
        "gift_card_applied": ("giftCardAmountCents", as_dollars),
        "total": ("totalCents", as_dollars),
    },
    "order_items": {
        "order_key": ("orderKey", as_text),
        "checkout_session_key": ("checkoutSessionKey", as_lower),
        "item_type": ("itemType", as_text),
        "ticket_key": ("ticketKey", as_text),
        "gift_card_key": ("giftCardKey", as_text),
        "event_key": ("eventKey", as_text),
        "quantity": ("quantity", as_integer),
        "unit_price": ("unitPriceCents", as_dollars),
        "line_total": ("lineTotalCents", as_dollars),
        "status": ("status", as_text),
        "created_at": ("createdAt", as_instant),
    },
    "tickets": {
        "order_key": ("orderKey", as_text),
        "order_item_key": ("orderItemKey", as_text),
        "event_key": ("eventKey", as_text),
        "status": ("status", as_text),
        "transferred_from_ticket_key": ("transferredFromTicketKey", as_text),
        "created_at": ("createdAt", as_instant),
    },
    "refunds": {
        "order_key": ("orderKey", as_text),
        "ticket_key": ("ticketKey", as_text),
        "amount": ("amountCents", as_dollars),
        "currency": ("currency", as_text),
        "reason": ("reason", as_text),
        "status": ("status", as_text),
        "processor_refund_id": ("stripeRefundId", as_text),
        "created_at": ("createdAt", as_instant),
        "completed_at": ("completedAt", as_instant),
    },
    "promo_redemptions": {
        "order_key": ("orderKey", as_text),
        "checkout_session_key": ("checkoutSessionKey", as_lower),
        "promo_code": ("promoCode", as_text),
        "event_key": ("eventKey", as_text),
        "order_discount": ("orderDiscountCents", as_dollars),
        "status": ("status", as_text),
        "reserved_at": ("reservedAt", as_instant),
        "redeemed_at": ("redeemedAt", as_instant),
    },
    "gift_cards": {
        "order_key": ("orderKey", as_text),
        "initial_amount": ("initialCents", as_dollars),
        "balance": ("balanceCents", as_dollars),
        "currency": ("currency", as_text),
        "status": ("status", as_text),
        "issued_at": ("issuedAt", as_instant),
        "created_at": ("createdAt", as_instant),
    },
    "gift_card_transactions": {
        "gift_card_key": ("giftCardKey", as_text),
        "order_key": ("orderKey", as_text),
        "amount": ("amountCents", as_dollars),
        "transaction_type": ("type", as_text),
        "created_at": ("createdAt", as_instant),
    },
    "checkout_sessions": {
        "status": ("status", as_text),
        "member_key": ("memberKey", as_text),
        "customer_hash": ("customerHash", as_text),
        "order_key": ("orderKey", as_text),
        "event_key": ("eventKey", as_text),
        "guest_count": ("guestCount", as_integer),
        "created_at": ("createdAt", as_instant),
        "hold_expires_at": ("holdExpiresAt", as_instant),
        "last_activity_at": ("lastActivityAt", as_instant),
    },
    "events": {
        "title": ("title", as_text),
        "url_path": ("urlPath", as_text),
        "event_date": ("eventDate", as_date),
        "start_time": ("startTime", as_text),
        "end_time": ("endTime", as_text),
        "stated_zone": ("timeZone", as_text),
        "stated_start_at": ("startAtUtc", as_instant),
        "stated_end_at": ("endAtUtc", as_instant),
        "venue_key": ("venueKey", as_text),
        "metro_key": ("metroKey", as_text),
        "instructor_key": ("instructorKey", as_text),
        "category": ("category", as_text),
        "event_type": ("eventType", as_text),
        "theme": ("theme", as_text),
        "status": ("status", as_text),
        "shop_capacity": ("capacity", as_integer),
        "shop_price": ("ticketPriceCents", as_dollars),
        "is_virtual": ("isVirtual", as_boolean),
        "no_tickets": ("noTickets", as_boolean),
        "external_ticket_url": ("externalTicketUrl", as_text),
        "legacy_id": ("wordpressSourceId", as_text),
        "created_at": ("createdAt", as_instant),
    },
    "venues": {
        "venue_name": ("name", as_text),
        "city": ("city", as_text),
        "state": ("state", as_text),
        "zip_code": ("zip", as_text),
        "latitude": ("latitude", as_number),
        "longitude": ("longitude", as_number),
        "metro_key": ("metroKey", as_text),
        "capacity": ("capacity", as_integer),
        "time_zone": ("timeZone", as_text),
        "legacy_id": ("wordpressSourceId", as_text),
        "created_at": ("createdAt", as_instant),
    },
    "metros": {
        "metro_name": ("name", as_text),
        "slug": ("slug", as_text),
        "url_path": ("urlPath", as_text),
        "state": ("state", as_text),
        "centre_place": ("centerPlace", as_text),
        "centre_latitude": ("centerLatitude", as_number),
        "centre_longitude": ("centerLongitude", as_number),
        "radius_miles": ("radiusMiles", as_number),
        "created_at": ("createdAt", as_instant),
    },
    "instructors": {
        "instructor_name": ("name", as_text),
        "url_path": ("urlPath", as_text),
        "city": ("city", as_text),
        "state": ("state", as_text),
        "start_date": ("startDate", as_date),
        "no_longer_teaches": ("noLongerTeaches", as_boolean),
        "legacy_id": ("wordpressSourceId", as_text),
        "created_at": ("createdAt", as_instant),
    },
}


def get_latest_records(shop_log: DataFrame) -> DataFrame:
    """Return the latest version of each record, regardless of payload validity, with a ``versions`` count."""
    latest_records = first_per_key(
        shop_log.select(*RECORD_KEYS, "updated_at", "loaded_at", "payload"),
        RECORD_KEYS,
        LATEST_VERSION_ORDER,
    )
    version_counts = aggregate(
        shop_log, RECORD_KEYS, "count(DISTINCT updated_at) AS versions"
    )
    return latest_records.join(version_counts, list(RECORD_KEYS), "left")


def stage_entity(shop_log: DataFrame, entity: str) -> DataFrame:
    """Parse an entity's latest records into typed columns, keyed by its singular name (e.g. ``order_key``).

    ``payload_key`` is the key read from the payload. A record whose latest payload is malformed is kept with
    null fields and never falls back to an older version.
    """
    columns = COLUMNS[entity]
    latest_records = first_per_key(
        shop_log.filter(f"entity = {literal(entity)}"),
        ["record_key"],
        LATEST_VERSION_ORDER,
    )
    fields = [KEY_FIELDS[entity], *(field for field, _ in columns.values())]

    def parse_field(field: str, parser: Callable[[str], str]) -> str:
        # Only the text parsers need a scalar check; the others already reject nested values.
        is_text = parser in (as_text, as_lower)
        return parser(
            scalar(f"record.{field}", "payload", f"'$.{field}'")
            if is_text
            else f"record.{field}"
        )

    return with_parsed_json(latest_records, "payload", fields, "record").selectExpr(
        f"record_key AS {entity.removesuffix('s')}_key",
        f"{parse_field(KEY_FIELDS[entity], as_text)} AS payload_key",
        "updated_at",
        *(
            f"{parse_field(field, parser)} AS {name}"
            for name, (field, parser) in columns.items()
        ),
    )


def union_ledger_entries(
    redemptions: DataFrame,
    gift_cards: DataFrame,
    gift_card_transactions: DataFrame,
    checkouts: DataFrame,
) -> DataFrame:
    """Union the four auxiliary ledgers, mapping each entity's monetary column to ``amount``."""
    return union_by_name(
        redemptions.selectExpr(
            "'promo_redemptions' AS entity",
            "promo_redemption_key AS record_key",
            "order_key",
            "event_key",
            "checkout_session_key",
            "promo_code",
            "status",
            "order_discount AS amount",
            "reserved_at AS started_at",
        ),
        gift_cards.selectExpr(
            "'gift_cards' AS entity",
            "gift_card_key AS record_key",
            "order_key",
            "payload_key AS gift_card_key",
            "status",
            "initial_amount AS amount",
            "balance",
            "created_at AS started_at",
        ),
        gift_card_transactions.selectExpr(
            "'gift_card_transactions' AS entity",
            "gift_card_transaction_key AS record_key",
            "order_key",
            "gift_card_key",
            "transaction_type",
            "amount",
            "created_at AS started_at",
        ),
        checkouts.selectExpr(
            "'checkout_sessions' AS entity",
            "checkout_session_key AS record_key",
            "order_key",
            "event_key",
            "lower(payload_key) AS checkout_session_key",
            "status",
            "guest_count",
            "created_at AS started_at",
        ),
    )
