"""Build Merkle trees of any size using time-forward processing.

Nodes are labelled so that children precede their parents, and are processed in label order. Instead of looking
up other nodes, each node pushes its digest onto a priority queue keyed by its parent's label. The reverse pass
uses the same mechanism to send each child its proof suffix, the part of the proof above it.

Trees are split into tiers of a few levels, and tiers into blocks, each the subtree of one node. Between tiers the
queue is a materialized table, which Spark's external sort delivers to the tasks in label order. A task's heap
holds the messages of only one block, so memory use is independent of both the size and the number of trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatledger.llm.tasks import prepare_tasks
from seatledger.operators.relational import union_by_name
from seatledger.runtime import materialize

# A proof step is the parent's hash input, with the child's own digest replaced by this placeholder.
DIGEST_PLACEHOLDER = "*"
PROOF_STEP_TERMINATOR = "/"

NodeLabel = tuple[int, int]


@dataclass(frozen=True)
class TreeShape:
    """The number of children per parent and of levels per tier. ``tier_levels`` does not affect the digests."""

    fan_out: int = 3
    tier_levels: int = 6

    def __post_init__(self):
        if self.fan_out < 2 or self.tier_levels < 1:
            raise ValueError(
                "a parent must take at least two nodes, and a tier at least one level"
            )

    @property
    def block_width(self) -> int:
        return self.fan_out**self.tier_levels

    def height(self, width: int) -> int:
        """Return the number of levels a tier adds to a tree with ``width`` input nodes."""
        return next(
            (
                levels
                for levels in range(self.tier_levels)
                if self.fan_out**levels >= width
            ),
            self.tier_levels,
        )


@dataclass(frozen=True)
class MerkleForest:
    """A set of Merkle trees: each tier's materialized input, and one root row (``tree``, ``digest``) per tree."""

    shape: TreeShape
    tiers: tuple[DataFrame, ...]
    tops: DataFrame


def build_merkle_forest(
    leaves: DataFrame, max_width: int, shape: TreeShape
) -> MerkleForest:
    """Hash every tree up to its root. A single leaf is its own root, but a trailing node without siblings is hashed.

    ``leaves`` is a materialized table with ``tree``, its ``width`` in leaves (at most ``max_width``), a contiguous
    zero-based ``position``, a ``digest`` and an optional ``cargo`` payload.
    """
    prepare_tasks(leaves.sparkSession)

    def compute_block_roots(rows: pa.Table, starts: list[int]) -> pa.Table:
        digests = rows["digest"].to_pylist()
        first_rows = rows.take(starts)
        blocks = zip(pairwise([*starts, len(rows)]), first_rows["width"].to_pylist())
        roots = [
            _hash_block(digests[start:end], shape.height(width), shape.fan_out)[1]
            for (start, end), width in blocks
        ]
        widths = -(-first_rows["width"].to_numpy() // shape.block_width)
        return pa.table(
            [first_rows["tree"], widths, first_rows["block"], roots],
            ["tree", "width", "position", "digest"],
        )

    tiers, messages = [], leaves
    while True:
        tiers.append(messages)
        tier_input = messages.select("tree", "width", "position", "digest")
        messages = materialize(
            _map_message_blocks(
                _with_block_and_slot(tier_input, shape),
                0,
                compute_block_roots,
                tier_input.schema,
            ),
            "digests",
        )
        max_width = -(-max_width // shape.block_width)
        if max_width <= 1:
            return MerkleForest(shape, tuple(tiers), messages.select("tree", "digest"))


def build_merkle_proofs(forest: MerkleForest, suffixes: DataFrame) -> DataFrame:
    """Return each leaf's ``tree``, ``position``, ``digest`` and ``cargo``, with its ``proof`` and root (``top``).

    ``suffixes`` has one row per ``tree``, with its ``top`` and the possibly empty ``proof`` that continues from it.
    """
    shape = forest.shape

    def propagate_proofs(rows: pa.Table, starts: list[int]) -> pa.Table:
        digests, proof_suffixes, widths = (
            rows[name].to_pylist() for name in ("digest", "proof", "width")
        )
        proofs = []
        for start, end in pairwise([*starts, len(rows)]):
            nodes, _ = _hash_block(
                digests[start + 1 : end], shape.height(widths[start + 1]), shape.fan_out
            )
            proofs += _build_block_proofs(nodes, proof_suffixes[start], shape.fan_out)
        node_rows = rows.take(np.delete(np.arange(len(rows)), starts))
        roots = rows["top"].take(np.repeat(starts, np.diff([*starts, len(rows)]) - 1))
        output = node_rows.drop_columns(["width", "block", "slot", "top", "proof"])
        return output.append_column("top", roots).append_column(
            "proof", pa.array(proofs, roots.type)
        )

    tier_proofs = suffixes.selectExpr("tree", "0L AS position", "top", "proof")
    for tier in reversed(forest.tiers):
        # Slot -1 sorts a block's proof suffix ahead of its nodes.
        parent_proofs = tier_proofs.selectExpr(
            "tree", "position AS block", "-1L AS slot", "top", "proof"
        )
        queue = union_by_name(_with_block_and_slot(tier, shape), parent_proofs)
        tier_proofs = _map_message_blocks(
            queue, -1, propagate_proofs, queue.drop("width", "block", "slot").schema
        )
    return tier_proofs


def _with_block_and_slot(messages: DataFrame, shape: TreeShape) -> DataFrame:
    width = shape.block_width
    return messages.selectExpr(
        "*", f"position DIV {width} AS block", f"position % {width} AS slot"
    )


def _map_message_blocks(
    queue: DataFrame,
    first_slot: int,
    process_blocks: Callable[[pa.Table, list[int]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``process_blocks`` to batches of complete blocks in label order, passing each block's start row."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending, batch])
            *starts, last_start = np.flatnonzero(
                rows["slot"].to_numpy() == first_slot
            ).tolist()
            if starts:
                yield from process_blocks(rows[:last_start], starts).to_batches()
            pending = rows[last_start:].to_batches()
        if pending:
            yield from process_blocks(pa.Table.from_batches(pending), [0]).to_batches()

    return (
        queue.repartition("tree", "block")
        .sortWithinPartitions("tree", "block", "slot")
        .mapInArrow(process_partition, schema)
    )


def _hash_block(
    digests: list[str], height: int, fan_out: int
) -> tuple[list[tuple[NodeLabel, list[str]]], str]:
    """Return a block's internal nodes in label order, each with its child digests, and the block's root digest."""
    queue = [
        ((1, index // fan_out), index, digest) for index, digest in enumerate(digests)
    ]
    nodes = []
    while (label := queue[0][0])[0] <= height:
        child_digests = []
        while queue and queue[0][0] == label:
            child_digests.append(heappop(queue)[2])
        nodes.append((label, child_digests))
        level, index = label
        heappush(
            queue,
            (
                (level + 1, index // fan_out),
                index,
                sha256("".join(child_digests).encode()).hexdigest(),
            ),
        )
    return nodes, queue[0][2]


def _build_block_proofs(
    nodes: list[tuple[NodeLabel, list[str]]], suffix: str, fan_out: int
) -> list[str]:
    """Return the proofs of a block's leaves from left to right, given the proof of its root.

    Labels are negated so that the min-heap pops them in reverse order.
    """
    queue = [((0, 0), suffix)]
    for (level, index), digests in reversed(nodes):
        _, parent_proof = heappop(queue)
        for child_index in range(len(digests)):
            step = "".join(
                [
                    *digests[:child_index],
                    DIGEST_PLACEHOLDER,
                    *digests[child_index + 1 :],
                    PROOF_STEP_TERMINATOR,
                ]
            )
            heappush(
                queue,
                ((1 - level, -index * fan_out - child_index), step + parent_proof),
            )
    return [proof for _, proof in sorted(queue, reverse=True)]
