"""A word-level suffix array over one shard of texts."""

from __future__ import annotations

import numpy as np

from seatledger.llm.arrays import mark_run_starts
from seatledger.llm.words import TokenizedTexts


class SuffixArray:
    """All suffixes in sorted order. Each text ends in a unique sentinel, so matches never cross text boundaries.

    ``order[rank]`` is the start position of the suffix with that rank, and text ``i`` starts at ``bounds[i]``.
    """

    def __init__(self, words: TokenizedTexts):
        text_indices = np.arange(len(words.bounds) - 1)
        self.symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + text_indices
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.order = _sort_suffixes(self.symbols)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range of suffixes sharing a ``depth``-symbol prefix to those whose next symbol is ``target``."""
        low = self._bisect(low, high, depth, target)
        return low, self._bisect(low, high, depth, target + 1)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            is_less = self.symbols[self.order[middle] + depth] < target[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def matching_statistics(text: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the length of the longest match in ``reference`` at each position of ``text``. Symbol -1 never matches.

    The suffixes of both are sorted together, so the best match is the nearest reference suffix on either side.
    Dropping a match's first symbol gives a match for the next suffix; reusing it keeps the comparison count linear.
    """
    combined = np.concatenate([text, [-1], reference, [-1]]).astype(np.int64)
    combined[combined < 0] = (
        combined.max() + 1 + np.arange(np.count_nonzero(combined < 0))
    )
    order = _sort_suffixes(combined)
    symbols = combined.tolist()
    match_lengths = np.zeros((2, len(text)), np.int64)
    for direction, suffixes in enumerate((order, order[::-1])):
        last_reference = np.maximum.accumulate(
            np.where(suffixes > len(text), np.arange(len(suffixes)), -1)
        )
        nearest = np.empty_like(suffixes)
        nearest[suffixes] = np.where(last_reference < 0, -1, suffixes[last_reference])
        length = 0
        for position, neighbor in enumerate(nearest[: len(text)].tolist()):
            length = max(length - 1, 0)
            while (
                neighbor >= 0
                and symbols[position + length] == symbols[neighbor + length]
            ):
                length += 1
            match_lengths[direction, position] = length
    return match_lengths.max(axis=0)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int64), 1
    while tied.size:
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = keys.argsort()
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order
