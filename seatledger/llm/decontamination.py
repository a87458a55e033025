"""Detect benchmark text in training documents to prevent test-set leakage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from seatledger.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    build_record_lists,
    row_sums,
    mark_run_starts,
)
from seatledger.llm.suffix_array import SuffixArray, matching_statistics
from seatledger.llm.tasks import (
    file_system,
    slice_by_bytes,
    with_text_columns,
    wrap_rows,
)
from seatledger.llm.words import TokenizedTexts, split_normalised_words
from seatledger.runtime import materialize

_SCHEMA = """
    n_words long, n_hit long, longest_match long, matches array<struct<item_id: string, start: long, length: long>>,
    contaminated boolean"""
_SPAN_SCHEMA = pa.schema(
    {"item_id": pa.string(), "start": pa.int64(), "length": pa.int64()}
)

# A block of benchmark items: (item ids, tokenized texts).
_BenchmarkBlock = tuple[pa.Array, TokenizedTexts]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    shard_bytes: int = 4 << 20,
    broadcast_bytes: int = 16 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Find exact word-sequence matches between each document and ``benchmark`` (``item_id``, ``text``).

    Each task splits its documents into shards of about ``shard_bytes``, builds a word-level suffix array per shard
    and binary-searches it for the first ``window`` words of every item suffix. Full match lengths are then computed
    in linear time, so items can be book-length. Documents are not shuffled. Tokenization lower-cases A-Z and splits
    on non-alphanumeric ASCII characters. A match must span at least ``window`` words, or the whole of a shorter
    item. A benchmark of up to ``broadcast_bytes`` is tokenized once and broadcast; a larger one is streamed from
    shared storage in blocks.

    Adds or replaces these columns: ``n_words``; ``matches``, the word spans matched by each item; ``n_hit``, the
    number of words in any span; ``longest_match``, the longest contiguous match in words; and ``contaminated``,
    true if ``n_hit`` is positive and at least ``min_share`` of ``n_words``.

    Null or empty texts have no matches and are never contaminated; long texts are never split or truncated. Items
    with the same id count as one, and a null id is treated as an empty string. Documents are processed independently,
    so duplicate rows are preserved. Empty input returns no rows, and an empty benchmark flags no documents.
    """
    read_benchmark = _distribute_benchmark(benchmark, broadcast_bytes, shard_bytes)

    def search_shard(texts: pa.Array) -> dict:
        words = split_normalised_words(texts)
        search = _ShardSearch(words, window)
        for item_ids, items in read_benchmark():
            search.add(item_ids, items)
        results = search.by_text()
        meets_threshold = (
            results["n_hit"] * min_share.denominator
            >= words.counts * min_share.numerator
        )
        return {
            **results,
            "n_words": words.counts,
            "contaminated": meets_threshold & (results["n_hit"] > 0),
        }

    return with_text_columns(documents, text_column, _SCHEMA, search_shard, shard_bytes)


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the same options, returning the rest unchanged."""
    annotated_df = find_contamination(
        wrap_rows(documents, text_column), benchmark, **options
    )
    return annotated_df.filter("NOT contaminated").select("row.*")


def _distribute_benchmark(
    benchmark: DataFrame, broadcast_bytes: int, block_bytes: int
) -> Callable[[], Iterable[_BenchmarkBlock]]:
    """Broadcast or materialize the benchmark, and return a function that reads all its items from any task."""

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[_BenchmarkBlock]:
        for batch in batches:
            for block_slice in slice_by_bytes(batch["text"], block_bytes):
                yield batch["item_id"][block_slice], split_normalised_words(
                    batch["text"][block_slice].cast(pa.string())
                )

    items_df = benchmark.filter("text IS NOT NULL").selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id",
        "CAST(text AS STRING) AS text",
    )
    [size_bytes] = items_df.selectExpr(
        "coalesce(sum(octet_length(item_id) + octet_length(text) + 8), 0)"
    ).first()
    if size_bytes <= broadcast_bytes:
        broadcast_blocks = items_df.sparkSession.sparkContext.broadcast(
            list(tokenize_batches(items_df.toArrow().combine_chunks().to_batches()))
        )
        return lambda: broadcast_blocks.value
    files = materialize(items_df, "benchmark").inputFiles()

    def stream_blocks() -> Iterator[pa.RecordBatch]:
        for fs, path in map(file_system, files):
            with pq.ParquetFile(path, filesystem=fs) as parquet_file:
                yield from tokenize_batches(parquet_file.iter_batches(batch_size=4096))

    return stream_blocks


class _ShardSearch:
    """Accumulates benchmark matches for one shard of documents."""

    def __init__(self, words: TokenizedTexts, window: int):
        self.vocabulary = words.vocabulary
        self.index = SuffixArray(words)
        self.window = window
        self.longest = np.zeros(len(self.index.order), np.int64)
        self.spans = [_SPAN_SCHEMA.empty_table()]

    def add(self, item_ids: pa.Array, items: TokenizedTexts) -> None:
        """Search the suffix array for every item suffix, one word at a time up to the window size, and record matches."""
        index = self.index
        token_ids = (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[items.ids]
        )
        position_to_item = offsets_to_row_indices(items.bounds)
        suffixes = np.flatnonzero(token_ids >= 0)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(index.order))
        depth = 0
        is_covered = np.zeros(len(index.order), bool)
        item_has_match = np.zeros(len(item_ids), bool)
        while suffixes.size:
            low, high = index.narrow(low, high, depth, token_ids[suffixes + depth])
            depth += 1
            item_idx = position_to_item[suffixes]
            has_match = low < high
            window_sizes = np.minimum(items.counts[item_idx], self.window)
            if (is_window_match := has_match & (depth == window_sizes)).any():
                starts = self._add_windows(
                    item_ids, np.stack([item_idx, low, high])[:, is_window_match], depth
                )
                self.longest[starts] = np.maximum(self.longest[starts], depth)
                if depth == self.window:
                    is_covered[starts[:, None] + np.arange(depth)] = item_has_match[
                        item_idx[is_window_match]
                    ] = True
            can_extend = (
                has_match
                & (depth < window_sizes)
                & (suffixes + depth < items.bounds[item_idx + 1])
            )
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]
        if item_has_match.any():
            self._measure(
                is_covered,
                TokenizedTexts(self.vocabulary, token_ids, items.bounds).of_texts(
                    item_has_match
                ),
            )

    def _measure(self, is_covered: np.ndarray, items: TokenizedTexts) -> None:
        """Update the longest match lengths. Longer matches consist of matched windows, so only those words are scanned."""
        covered_idx = np.flatnonzero(is_covered)
        positions = np.insert(
            covered_idx, np.flatnonzero(np.diff(covered_idx) > 1) + 1, -1
        )
        token_ids = np.where(positions < 0, -1, self.index.symbols[positions])
        lengths = matching_statistics(
            token_ids, np.insert(items.ids, items.bounds[1:], -1)
        )[positions >= 0]
        self.longest[covered_idx] = np.maximum(
            self.longest[covered_idx], lengths * (lengths >= self.window)
        )

    def _add_windows(
        self, item_ids: pa.Array, match_ranges: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Merge each item's overlapping or adjacent windows into spans, and return the distinct window start positions."""
        item_idx, low, high = np.unique(match_ranges, axis=1)
        item_idx = np.repeat(item_idx, high - low)
        starts = self.index.order[concat_ranges(low, high - low)]
        order = np.lexsort([starts, item_idx])
        item_idx, starts = item_idx[order], starts[order]
        is_span_start = mark_run_starts(item_idx) | (
            np.diff(starts, prepend=0) > window_size
        )
        lengths = (
            starts[np.append(is_span_start[1:], True)]
            + window_size
            - starts[is_span_start]
        )
        self.spans.append(
            pa.table(
                [
                    item_ids.take(item_idx[is_span_start]),
                    starts[is_span_start],
                    lengths,
                ],
                schema=_SPAN_SCHEMA,
            )
        )
        return np.unique(starts)

    def by_text(self) -> dict:
        offsets = self.index.bounds
        spans = (
            pa.concat_tables(self.spans)
            .group_by(_SPAN_SCHEMA.names, use_threads=False)
            .aggregate([])
        )
        spans = spans.sort_by(
            [(name, "ascending") for name in ("start", "length", "item_id")]
        )
        starts = spans["start"].to_numpy()
        lengths = spans["length"].to_numpy()
        text_idx = offsets.searchsorted(starts, side="right") - 1
        coverage_deltas = np.bincount(starts, minlength=offsets[-1]) - np.bincount(
            starts + lengths, minlength=offsets[-1]
        )
        item_ids = spans["item_id"].combine_chunks()
        return {
            "n_hit": row_sums(coverage_deltas.cumsum() > 0, offsets),
            "longest_match": np.maximum.reduceat(self.longest, offsets[:-1]),
            "matches": build_record_lists(
                len(offsets) - 1,
                text_idx,
                item_id=item_ids,
                start=starts - offsets[text_idx],
                length=lengths,
            ),
        }
