"""Detect streamed charges whose matching order has changed.

The payment processor usually reports a charge before the shop exports its order, and a checkout key can move from
an abandoned order to the paid one. Each charge therefore keeps its order join keys, called its *reference*, so it
can be matched again later. A *rematch* only maps a reference to an order, and the highest ``generation`` wins, so
duplicate or superseded rematches have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.models import payments
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import aggregate
from seatledger.runtime import materialize

REMATCHES_SCHEMA = (
    "charge_id string, reference string, order_key string, generation long"
)

_HAS_MATCH_KEY_EXPR = f"coalesce({', '.join(payments.MATCH_KEYS)}) IS NOT NULL"
# The archive is immutable, so a charge without a shop join key needs no reference.
REFERENCE_EXPR = f"IF({_HAS_MATCH_KEY_EXPR}, to_json(array({', '.join(payments.ORDER_REFERENCE_KEYS)})), NULL)"

_CHARGE_REFERENCE_KEYS = ["charge_id", "reference"]


def compute_next_rematches(
    revisions: DataFrame, rematches: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Return the next generation of ``rematches``: active references that now match a different order, or none."""
    [next_generation] = rematches.selectExpr("coalesce(max(generation), 0) + 1").first()
    claims = revisions.filter("reference IS NOT NULL")
    claim_counts = aggregate(
        claims,
        [*_CHARGE_REFERENCE_KEYS, "order_key AS claimed"],
        "sum(transactions) AS times",
    )
    latest_rematches = first_per_key(
        rematches, _CHARGE_REFERENCE_KEYS, "generation DESC"
    )
    key_exprs = (
        f"from_json(reference, 'array<string>')[{i}] AS {name}"
        for i, name in enumerate(payments.ORDER_REFERENCE_KEYS)
    )
    active_claims = claim_counts.filter("times > 0").join(
        latest_rematches, _CHARGE_REFERENCE_KEYS, "left"
    )
    old_matches = active_claims.selectExpr(
        *_CHARGE_REFERENCE_KEYS,
        "nvl2(generation, order_key, claimed) AS credited",
        *key_exprs,
    )
    new_matches = payments.with_matched_order(
        materialize(old_matches, "references"),
        payments.build_order_lookups(shop_orders),
    )
    changed_matches = new_matches.filter("order_key IS DISTINCT FROM credited")
    return changed_matches.selectExpr(
        *_CHARGE_REFERENCE_KEYS, "order_key", f"{next_generation}L AS generation"
    ).distinct()
