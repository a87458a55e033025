"""Blocked Bloom filters over 64-bit fingerprints, one filter per key shard.

A key sets one bit in each 32-bit lane of a single 256-bit block, so a probe touches one cache line.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.llm.arrays import lengths_to_offsets, mix64
from seatledger.operators.relational import aggregate

BLOCK_BYTES = 32
_LANES = 8
# Each block is represented as four 64-bit integer columns so that Spark can merge it with bit_or.
_BIT_COLUMNS = [f"bits_{word_index}" for word_index in range(4)]


@dataclass(frozen=True)
class BloomLayout:
    """Layout of the concatenated filters: shard ``s`` uses blocks ``bounds[s]:bounds[s + 1]``, or none if empty."""

    bounds: np.ndarray

    @classmethod
    def sized_for(
        cls, counts_by_shard: Mapping[int, int], bits_per_key: int
    ) -> BloomLayout:
        key_counts = [
            counts_by_shard.get(shard, 0)
            for shard in range(max(counts_by_shard, default=0) + 1)
        ]
        return cls(
            lengths_to_offsets(
                [-(-count * bits_per_key // (8 * BLOCK_BYTES)) for count in key_counts]
            )
        )

    def sections(self, max_bytes: int) -> list[range]:
        """Split the filters into contiguous block ranges that are each small enough to broadcast."""
        step = max(max_bytes // BLOCK_BYTES, 1)
        num_blocks = int(self.bounds[-1])
        return [
            range(start, min(start + step, num_blocks))
            for start in range(0, num_blocks, step)
        ]

    def shards_in(self, section: range) -> tuple[int, int]:
        """Return the first and last shard with a block in the section."""
        first, last = (
            np.searchsorted(self.bounds, [section[0], section[-1]], side="right") - 1
        )
        return int(first), int(last)

    def locate(
        self, section: range, shards: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that map to the section, and their block offsets within it."""
        block_counts = np.diff(self.bounds)[shards]
        blocks = (
            self.bounds[shards]
            + (fingerprints >> 1).view(np.int64) % np.maximum(block_counts, 1)
            - section.start
        )
        key_indices = np.flatnonzero(
            (block_counts > 0) & (blocks >= 0) & (blocks < len(section))
        )
        return key_indices, blocks[key_indices]


@dataclass(frozen=True)
class BloomSection:
    """The bit array for a contiguous range of blocks."""

    layout: BloomLayout
    blocks: range
    lanes: np.ndarray

    def positives(self, shards: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in this section. An inserted key matches exactly one section."""
        candidates, blocks = self.layout.locate(self.blocks, shards, fingerprints)
        hashes = mix64(fingerprints[candidates])
        for lane in range(_LANES):
            is_set = self.lanes[blocks, lane] & _lane_bit_mask(hashes, lane) != 0
            candidates = candidates[is_set]
            blocks = blocks[is_set]
            hashes = hashes[is_set]
        return candidates


def build_bloom_section(
    keys: DataFrame, layout: BloomLayout, blocks: range
) -> BloomSection:
    """Build a section from ``shard`` and ``fingerprint``. Executors merge bits; the driver collects a row per block."""

    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            key_indices, block_offsets = layout.locate(
                blocks, batch["shard"].to_numpy(), fingerprints
            )
            hashes = mix64(fingerprints[key_indices])
            words = np.stack(
                [_lane_bit_mask(hashes, lane) for lane in range(_LANES)], axis=1
            ).view(np.int64)
            yield pa.record_batch([block_offsets, *words.T], ["block", *_BIT_COLUMNS])

    first_shard, last_shard = layout.shards_in(blocks)
    shard_keys = keys.filter(f"shard BETWEEN {first_shard} AND {last_shard}").select(
        "shard", "fingerprint"
    )
    masks = shard_keys.mapInArrow(
        compute_block_masks,
        ", ".join(f"{name} long" for name in ("block", *_BIT_COLUMNS)),
    )
    merged = aggregate(
        masks, ["block"], *(f"bit_or({name}) AS {name}" for name in _BIT_COLUMNS)
    ).toArrow()
    words = np.zeros((len(blocks), len(_BIT_COLUMNS)), np.int64)
    words[merged["block"].to_numpy()] = np.stack(
        [merged[name].to_numpy() for name in _BIT_COLUMNS], axis=1
    )
    return BloomSection(layout, blocks, words.view(np.uint32))


def _lane_bit_mask(hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint32(1) << ((hashes >> np.uint64(5 * lane)) & 31).astype(np.uint32)
