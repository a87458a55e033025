"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from seatledger.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from seatledger.llm.words import split_normalised_words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48
# Poisson(1) inverse CDF lookup table, mapping 16 bits of a cell's hash to its dart count.
_DART_COUNTS = np.cumsum(
    [math.exp(-1) / math.factorial(n) for n in range(12)]
).searchsorted((np.arange(1 << 16) + 0.5) / (1 << 16))


class WeightedShingles(NamedTuple):
    """Hashes of a text's distinct shingles. A shingle that occurs ``n`` times has weight ``1 + ln(n)``."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_weighted_shingles(
    texts: pa.StringArray, shingle_size: int
) -> Iterator[WeightedShingles]:
    """Yield each text's weighted shingles of ``shingle_size`` words. Texts with fewer words, or none, have one shingle."""
    words = split_normalised_words(texts)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    for text_idx, word_hashes in enumerate(words.by_text(vocab_hashes[words.ids])):
        if not word_hashes.size:
            word_hashes = np.array(
                [xxhash.xxh3_64_intdigest(texts[text_idx].as_buffer())], np.uint64
            )
        n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
        shingles = word_hashes[:n_shingles]
        for shift in range(1, min(shingle_size, len(word_hashes))):
            shingles = shingles * GOLDEN_GAMMA + word_hashes[shift : shift + n_shingles]
        distinct_shingles, counts = np.unique(shingles, return_counts=True)
        yield WeightedShingles(distinct_shingles, 1 + np.log(counts))


def compute_dart_minhash(shingles: WeightedShingles, n_hashes: int) -> np.ndarray:
    """Compute a signature whose per-slot collision probability is the weighted Jaccard similarity of two texts.

    Each shingle's hash seeds a Poisson process on a weight-by-rank plane, with a rate of one point (dart) per unit
    cell. Darts below the text's weight for that shingle are accepted. Each dart hashes to one signature slot, which
    keeps the minimum accepted rank. Whole rows of cells are generated in rank order until every slot is filled.
    For ``k`` slots this takes about ``k ln k`` darts plus one per shingle, instead of ``k`` hashes per shingle.

    Weights here are at least 1, so unit cells reject no more darts than the paper's dyadic regions.
    """
    widths = np.ceil(shingles.weights).astype(np.int64)
    weight_offsets = concat_ranges(np.zeros_like(widths), widths)
    column_hashes = mix64(
        np.repeat(shingles.hashes, widths) + weight_offsets.astype(np.uint64)
    )
    accept_thresholds = (np.repeat(shingles.weights, widths) - weight_offsets) * (
        1 << 32
    )
    rows_per_batch = math.ceil(
        n_hashes * (math.log(n_hashes) + 2) / shingles.weights.sum()
    )

    signature = np.full(n_hashes, _EMPTY_SLOT, np.uint64)
    first_row = 0
    while signature.max() == _EMPTY_SLOT:
        rows = np.arange(first_row, first_row + rows_per_batch, dtype=np.uint64)
        cell_hashes = mix64((rows[:, None] + column_hashes).ravel())
        dart_counts = _DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
        cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
        darts = mix64(
            cell_hashes[cell_idx]
            + concat_ranges(np.zeros_like(dart_counts), dart_counts).view(np.uint64)
        )
        row_idx, column_idx = np.divmod(cell_idx, len(column_hashes))
        ranks = rows[row_idx] << _FRACTION_BITS | mix64(darts) >> 64 - _FRACTION_BITS
        ranks[darts & 0xFFFFFFFF >= accept_thresholds[column_idx]] = _EMPTY_SLOT
        np.minimum.at(
            signature, ((darts >> 32) * np.uint64(n_hashes) >> 32).view(np.int64), ranks
        )
        first_row += rows_per_batch
    return signature
