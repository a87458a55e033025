"""Prune near-duplicate candidates in large groups in linear time, using shingle document frequencies."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.llm.arrays import mix64
from seatledger.llm.darts import compute_weighted_shingles
from seatledger.llm.tasks import slice_by_bytes, with_text_columns
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.runtime import materialize


def may_reach(members: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the members (``group``, ``node``, text as ``payload``) that could be similar to another in their group.

    A text's overlap is at most the weight of its shingles that occur elsewhere in the group, and any match has at
    least the group's minimum total weight. This gives an upper bound on weighted Jaccard similarity, so texts whose
    bound is below the threshold can be dropped without losing links. Each node must belong to only one group.
    """

    def compute_total_weights(texts: pa.StringArray) -> dict:
        return {
            "total": [
                shingles.weights.sum()
                for shingles in compute_weighted_shingles(texts, shingle_words)
            ]
        }

    weighted_members = materialize(
        with_text_columns(members, "payload", "total double", compute_total_weights),
        "weighed",
    )
    slice_shingles = weighted_members.select("group", "node", "payload").mapInArrow(
        partial(_aggregate_group_shingles, shingle_words),
        "shingle long, node long, weight double",
    )
    shingle_stats = aggregate(
        slice_shingles,
        ["shingle"],
        "count(*) AS slices",
        "max(node) AS node",
        "max(weight) AS weight",
    )
    unshared_weights = aggregate(
        shingle_stats.filter("slices = 1 AND node IS NOT NULL"),
        ["node"],
        "sum(weight) AS own",
    )
    totals = weighted_members.select("group", "node", "total")
    bounds = join_skewed(
        totals.join(unshared_weights, "node", "left"),
        aggregate(totals, ["group"], "min(total) AS lightest"),
        "group",
    )
    candidates = bounds.selectExpr("*", "total - coalesce(own, 0) AS shared").filter(
        f"shared >= {threshold - 1e-9}D * (total + greatest(lightest - shared, 0))"
    )
    return weighted_members.join(
        materialize(candidates.select("node"), "hopeful"), "node", "left_semi"
    ).drop("total")


def group_by_rare_shingles(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return (``group``, ``node``) rows such that every pair of similar texts (``node``, ``payload``) shares a group.

    Uses prefix filtering, with shingles ordered by document frequency. The shingles before the first one that a
    text shares with a match are unshared, so they make up at most ``1 - threshold`` of its weight. Each text is
    therefore assigned to the group of every shingle up to that cumulative weight. Template shingles sort last, so
    texts that share little else are never grouped together.
    """
    node_shingles = members.select("node", "payload").mapInArrow(
        partial(_explode_shingles, shingle_words),
        "shingle long, node long, weight double",
    )
    with_doc_freqs = join_skewed(
        node_shingles,
        aggregate(node_shingles, ["shingle"], "count(*) AS holders").filter(
            "holders > 1"
        ),
        "shingle",
    )
    suffix_weight_expr = "sum(weight) OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC ROWS UNBOUNDED PRECEDING)"
    is_rare_expr = f"{suffix_weight_expr} >= {threshold - 1e-9}D * sum(weight) OVER (PARTITION BY node) AS is_rare"
    rare_shingles = with_doc_freqs.selectExpr("*", is_rare_expr).filter(
        "is_rare AND holders IS NOT NULL"
    )
    rare_shingles = materialize(
        rare_shingles.select("shingle", "node"), "rare-shingles"
    )
    # The group id is a hash of its members, so shingles shared by the same texts collapse into one group.
    groups = aggregate(
        rare_shingles,
        ["shingle"],
        "count(*) AS members",
        "bit_xor(xxhash64(node)) AS group",
    )
    return (
        join_skewed(rare_shingles, groups.filter("members > 1"), "shingle", "inner")
        .select("group", "node")
        .distinct()
    )


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["payload"]):
            hashes, weights = zip(
                *compute_weighted_shingles(
                    batch["payload"][row_slice].cast(pa.string()), shingle_words
                )
            )
            nodes = np.repeat(
                batch["node"][row_slice].to_numpy(), list(map(len, hashes))
            )
            shingles = np.concatenate(hashes).view(np.int64)
            yield pa.record_batch(
                {"shingle": shingles, "node": nodes, "weight": np.concatenate(weights)}
            )


def _aggregate_group_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each group's distinct shingles per slice, with null ``node`` and ``weight`` if several texts share one."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["payload"]):
            hashes, weights = zip(
                *compute_weighted_shingles(
                    batch["payload"][row_slice].cast(pa.string()), shingle_words
                )
            )
            text_indices = np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
            groups, nodes = (
                batch[name][row_slice].to_numpy() for name in ("group", "node")
            )
            group_salted_hashes = (
                np.concatenate(hashes) + mix64(groups.view(np.uint64))[text_indices]
            )
            shingles, first_indices, doc_freqs = np.unique(
                group_salted_hashes, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "node": pa.array(
                        nodes[text_indices[first_indices]], mask=doc_freqs > 1
                    ),
                    "weight": pa.array(
                        np.concatenate(weights)[first_indices], mask=doc_freqs > 1
                    ),
                }
            )
