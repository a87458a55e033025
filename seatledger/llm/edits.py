"""Fingerprint words and their single-character edits without building the edited strings.

A word's fingerprint is the sum of its (code point, position) hashes. Each edit's fingerprint is derived from
prefix sums in constant time, so the cost per word is O(length * alphabet size).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    mark_run_starts,
)
from seatledger.llm.words import utf8_bytes


class Edits(NamedTuple):
    """Edits that replace the code point at ``position`` of word ``owner`` with ``letter`` (empty for deletions)."""

    letter: str
    owner: np.ndarray
    position: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray


class CodePointWords:
    """A batch of words stored as a flat array of code points."""

    def __init__(self, words: pa.StringArray):
        self._points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._bounds = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        self._owner = offsets_to_row_indices(self._bounds)
        self._position = np.arange(len(self._points)) - self._bounds[self._owner]
        self._terms = _positional_hash(self._points, self._position)
        self._sums = _prefix_sums(self._terms)

    @property
    def fingerprints(self) -> np.ndarray:
        return np.diff(self._sums[self._bounds])

    def edits(self, alphabet: str) -> Iterator[Edits]:
        """Yield all distinct deletions, and all substitutions by an ``alphabet`` letter with a higher code point.

        Insertions and substitutions by a lower code point are the inverses of these edits, so each pair of words
        at edit distance 1 is generated exactly once, in one direction.
        """
        word_idx, positions = self._owner, self._position
        word_lengths = np.diff(self._bounds)[word_idx]

        # Deleting any letter in a run of identical letters gives the same word, so only delete the first.
        edit_idx = np.flatnonzero(mark_run_starts(word_idx, self._points))
        shifted_sums = _prefix_sums(_positional_hash(self._points, positions - 1))
        prefix_hashes = (
            self._sums[edit_idx] - self._sums[self._bounds[word_idx[edit_idx]]]
        )
        suffix_hashes = (
            shifted_sums[self._bounds[word_idx[edit_idx] + 1]]
            - shifted_sums[edit_idx + 1]
        )
        yield Edits(
            "",
            word_idx[edit_idx],
            positions[edit_idx],
            word_lengths[edit_idx] - 1,
            prefix_hashes + suffix_hashes,
        )

        hashes_without_char = self.fingerprints[word_idx] - self._terms
        for letter in alphabet:
            edit_idx = np.flatnonzero(self._points < ord(letter))
            edited_hashes = hashes_without_char[edit_idx] + _positional_hash(
                np.uint32(ord(letter)), positions[edit_idx]
            )
            yield Edits(
                letter,
                word_idx[edit_idx],
                positions[edit_idx],
                word_lengths[edit_idx],
                edited_hashes,
            )


def _positional_hash(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64((positions.astype(np.uint64) << 32) | code_points)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
