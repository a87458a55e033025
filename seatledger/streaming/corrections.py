"""Compute order totals from a payment stream by summing signed corrections.

Two events can change an existing total: a transaction is refetched with different values, or a charge is matched or
rematched to an order. Each has its own keyed state, which retracts the old contribution and adds the new one.
Amounts are integer cents, so retractions cancel exactly. Rows are combined map-side by key before both shuffles,
which limits skew from hot transactions or charges.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import add, itemgetter, sub
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from seatledger.models import payments
from seatledger.operators.relational import aggregate, union_by_name
from seatledger.runtime import materialize
from seatledger.shipping import ship_library
from seatledger.streaming.buckets import STATE_BUCKETS, fold_by_key
from seatledger.streaming.rematching import REFERENCE_EXPR

_SUM_COLUMNS = (*payments.ORDER_AMOUNTS, "transactions")
_ZERO_SUMS = (0,) * len(_SUM_COLUMNS)
# A charge's own transaction carries a claim, which assigns the charge to an order or to none. The earliest claim wins.
_CLAIM_COLUMNS = ("claimed_at", "claimant", "reference", "order_key")
_NO_CLAIM = (0, None, None, None)
_GET_UPDATE_VALUES = itemgetter("generation", *_CLAIM_COLUMNS, *_SUM_COLUMNS)

_SUM_SCHEMA = ", ".join(f"{name} long" for name in _SUM_COLUMNS)
_CLAIM_SCHEMA = "claimed_at long, claimant string, reference string, order_key string"
REVISIONS_SCHEMA = f"charge_id string, {_CLAIM_SCHEMA}, {_SUM_SCHEMA}"

# Maps each reference to the (generation, order key) of its latest rematch.
_Rematches = dict[str, tuple[int, str | None]]


class _TransactionSnapshot(NamedTuple):
    """The fields of a single transaction fetch that affect order totals."""

    created: int
    fetched: int
    charge_id: str | None
    claims: bool
    reference: str | None
    order_key: str | None
    fees: int
    refunded: int
    disputed: int
    transactions: int

    @property
    def version(self) -> tuple[int, int]:
        return self.created, self.fetched

    def revision(self, txn_id: str, sign: int) -> tuple:
        claim = (
            (self.created, txn_id, self.reference, self.order_key)
            if self.claims
            else _NO_CLAIM
        )
        return (
            self.charge_id,
            *claim,
            *(sign * getattr(self, name) for name in _SUM_COLUMNS),
        )


def compute_transaction_revisions(
    fetches: DataFrame, shop_orders: DataFrame, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit each transaction's latest contribution to its charge, and a retraction of the contribution it replaces.

    Stale, duplicate and unchanged fetches emit nothing, nor do transactions without a charge, which have no order.
    The state is one small entry per transaction and holds no customer data, not even a hash.
    """
    ship_library(fetches.sparkSession)
    lookups = {
        key: materialize(df, key)
        for key, df in payments.build_order_lookups(shop_orders).items()
    }
    snapshots = payments.with_matched_order(fetches, lookups).selectExpr(
        "txn_id",
        "unix_micros(created_at) AS created",
        "unix_micros(fetched_at) AS fetched",
        "charge_id",
        "source_object <=> 'charge' AS claims",
        f"{REFERENCE_EXPR} AS reference",
        "order_key",
        *(
            f"bigint(rint(coalesce({amount}, 0) * 100)) AS {name}"
            for name, amount in payments.ORDER_AMOUNTS.items()
        ),
        "1L AS transactions",
    )
    deduplicated = snapshots.mapInPandas(_deduplicate_batches, snapshots.schema)
    return fold_by_key(
        deduplicated, "txn_id", _update_transaction_state, REVISIONS_SCHEMA, buckets
    ).where("charge_id IS NOT NULL")


def aggregate_order_totals(
    revisions: DataFrame, rematches: DataFrame, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Aggregate charge-level corrections into streaming totals per order, in dollars.

    A charge's state holds its running sums, which stay fixed-size across refunds and disputes, and its claims (the
    processor creates one). Sums are held in state until a claim resolves to an order, and rematching the claim's
    reference reassigns them. An order whose charges have all been reassigned has zero ``transactions``.
    """
    updates = (
        union_by_name(revisions, rematches)
        .fillna(0)
        .mapInPandas(_preaggregate_batches, f"generation long, {REVISIONS_SCHEMA}")
    )
    corrections = fold_by_key(
        updates,
        "charge_id",
        _update_charge_state,
        f"order_key string, {_SUM_SCHEMA}",
        buckets,
    )
    dollar_sums = (f"sum({name}) / 100 AS {name}" for name in payments.ORDER_AMOUNTS)
    return aggregate(
        corrections, ["order_key"], *dollar_sums, "sum(transactions) AS transactions"
    )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        batch.sort_values(["created", "fetched"]).drop_duplicates("txn_id", keep="last")
        for batch in batches
    )


def _preaggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    group_keys = ["generation", "charge_id", *_CLAIM_COLUMNS]
    return (
        batch.groupby(group_keys, as_index=False, dropna=False, sort=False).sum()
        for batch in batches
    )


def _update_transaction_state(
    txn_id: str, state: list | None, fetches: list[dict]
) -> tuple[list, list[tuple]]:
    previous = _TransactionSnapshot(*state) if state else None
    latest = max(
        (_TransactionSnapshot(**fetch) for fetch in fetches),
        key=lambda snapshot: snapshot.version,
    )
    if previous and latest.version <= previous.version:
        return state, []
    if previous and latest == previous._replace(fetched=latest.fetched):
        return list(latest), []
    return list(latest), [
        snapshot.revision(txn_id, sign)
        for sign, snapshot in ((-1, previous), (1, latest))
        if snapshot
    ]


def _update_charge_state(
    _: str, state: list | None, updates: list[dict]
) -> tuple[list, list[tuple]]:
    old_sums, claim_entries, rematch_entries = state or (_ZERO_SUMS, [], [])
    claim_counts = Counter({tuple(claim): count for *claim, count in claim_entries})
    rematches = {reference: tuple(rematch) for reference, *rematch in rematch_entries}
    old_order_key = _resolve_order_key(claim_counts, rematches)
    sums = tuple(old_sums)
    for (
        generation,
        claimed_at,
        claim_txn_id,
        reference,
        order_key,
        *amounts,
        transactions,
    ) in map(_GET_UPDATE_VALUES, updates):
        sums = tuple(map(add, sums, (*amounts, transactions)))
        if claim_txn_id is not None:
            claim_counts[claimed_at, claim_txn_id, reference, order_key] += transactions
        elif generation > rematches.get(reference, (0, None))[0]:
            rematches[reference] = generation, order_key
    claim_entries = [(*claim, count) for claim, count in claim_counts.items() if count]
    rematch_entries = [
        (reference, *rematch) for reference, rematch in rematches.items()
    ]

    order_deltas = defaultdict(lambda: _ZERO_SUMS)
    for order_key, op, amounts in (
        (old_order_key, sub, old_sums),
        (_resolve_order_key(claim_counts, rematches), add, sums),
    ):
        order_deltas[order_key] = tuple(map(op, order_deltas[order_key], amounts))
    corrections = [
        (key, *amounts)
        for key, amounts in order_deltas.items()
        if key is not None and any(amounts)
    ]
    return [sums, claim_entries, rematch_entries], corrections


def _resolve_order_key(claim_counts: Counter, rematches: _Rematches) -> str | None:
    """Return the earliest active claim's order key after any rematch, breaking ties by lowest transaction ID."""
    active_claims = [claim for claim, count in claim_counts.items() if count > 0]
    *_, reference, order_key = min(
        active_claims, key=lambda claim: claim[:2], default=_NO_CLAIM
    )
    return rematches.get(reference, (0, order_key))[1]
