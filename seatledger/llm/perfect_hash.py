"""Minimal perfect hashing of 64-bit keys using about 3.3 bits per key (Limasset et al., 2017)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from seatledger.llm.arrays import lengths_to_offsets, mix64

_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys to the indices 0 to ``n - 1`` without storing the keys.

    Each level is a bit array. A key that hashes without a collision sets its bit, and colliding keys move to the
    next level. A key's index is its bit's rank (the count of set bits before it). Lookups probe 1.6 levels on average.
    """

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        keys, levels = np.unique(keys), []
        while keys.size:
            n_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to the index of another key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[pending], level, 64 * n_words)
            word_idx = word_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self.words[word_idx] & bit_mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - np.uint64(1))
            )
            indices[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
            if not pending.size:
                break
        return indices

    def to_bytes(self) -> bytes:
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def read(cls, read_at: Callable[[int, int], bytes]) -> tuple[PerfectHash, int]:
        """Read a hash from the start of a file via ``read_at(offset, size)``. Return it and its size in bytes."""
        level_words = np.frombuffer(
            read_at(8, 8 * int.from_bytes(read_at(0, 8), "little")), "<u8"
        )
        words = np.frombuffer(
            read_at(8 + level_words.nbytes, 8 * int(level_words.sum())), "<u8"
        )
        return cls(level_words, words), 8 + level_words.nbytes + words.nbytes

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(n_bits)).astype(np.int64)
