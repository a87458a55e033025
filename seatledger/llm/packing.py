"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from seatledger.llm.arrays import concat_ranges
from seatledger.llm.tasks import slice_by_bytes
from seatledger.llm.tokens import ENCODING_BYTES, SharedTokenizer, serialize_token_ids
from seatledger.operators.relational import aggregate, create_local_table
from seatledger.runtime import materialize

SEQUENCE_LENGTH = 2048

# Chunks of the same length are numbered within hash buckets (lots). The bucket count grows beyond the minimum
# as needed to keep each bucket within a few megabytes.
_MIN_LOTS = 32
_PIECES_PER_LOT = 256


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32); other input columns are ignored. A null or empty text produces one chunk
    containing only ``end_id``. Every row is tokenized, even if its id is null or duplicated.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], ENCODING_BYTES):
                token_ids, doc_offsets = tokenizer.encode(
                    batch["text"][row_slice], end_id
                )
                n_chunks = -(-np.diff(doc_offsets) // capacity)
                doc_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
                chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
                chunk_offsets = np.append(
                    doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": np.diff(chunk_offsets),
                        "ids": serialize_token_ids(token_ids, chunk_offsets),
                    }
                )

    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence using minimum bin slack packing.

    Chunks of equal ``length`` are interchangeable, so the whole table is planned at once from a length histogram
    of at most ``capacity`` rows. Each chunk then takes the next free slot for its length. To handle skewed
    lengths, chunks are numbered within buckets hashed on ``keys``, which also make the result independent of
    partitioning. Rows with duplicate or null keys each get their own slot.

    All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Both are
    null if ``length`` is null or outside 1 to ``capacity``. Empty input produces empty output.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    counts = dict(
        chunks.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    # The size of both broadcast tables (bucket counts and placements) is bounded by the capacity alone.
    bucket_counts = [
        (length, max(_MIN_LOTS, count // _PIECES_PER_LOT))
        for length, count in counts.items()
    ]
    bucketed = (
        chunks.select(
            struct("*").alias("row"),
            struct(*keys).alias("key"),
            col("length").cast("long"),
        )
        .join(
            broadcast(
                create_local_table(
                    chunks.sparkSession, bucket_counts, "length long, lots long"
                )
            ),
            "length",
            "left",
        )
        .withColumn("lot", expr(f"pmod(xxhash64(key), coalesce(lots, {_MIN_LOTS}))"))
    )
    numbered = bucketed.join(
        _count_preceding_chunks(bucketed), ["length", "lot"], "left"
    ).selectExpr(
        "row",
        "length",
        "earlier + row_number() OVER (PARTITION BY length, lot ORDER BY key) - 1 AS number",
    )
    placements = create_local_table(
        chunks.sparkSession,
        _plan_placements(counts, capacity),
        "for_length long, first_number long, end_number long, copies long, first_sequence long, first_offset long",
    )
    join_condition = expr(
        "length = for_length AND number >= first_number AND number < end_number"
    )
    return numbered.join(broadcast(placements), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV copies AS sequence_id",
        "first_offset + (number - first_number) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``lengths`` for an attention mask."""
    grouped_chunks = aggregate(
        packed.filter("sequence_id IS NOT NULL"),
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces",
    )
    return grouped_chunks.selectExpr(
        "sequence_id",
        "reduce(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def pack_minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack items, given as a count per length, and yield each distinct bin pattern with its repeat count.

    The fullest pattern is repeated as often as the remaining items allow. That leaves one of its lengths with
    fewer than ``capacity`` items, and at most half as many as before, so there are at most about
    ``capacity * log2(capacity)`` distinct patterns regardless of the item count.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        pattern = find_fullest_bin(remaining, capacity)
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def find_fullest_bin(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the fullest bin that contains the longest item. ``counts`` must be ordered by descending length.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if a subset of the items seen so far adds up to
    ``s``. Long items are tried first, which saves the short ones for filling gaps in later bins.
    """
    longest = next(iter(counts))
    free_space = capacity - longest
    sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in (length for length in counts if length <= free_space):
        for _ in range(min(counts[length] - (length == longest), free_space // length)):
            steps.append((length, sums))
            sums = (sums | sums << length) & capacity_mask
        if sums >> free_space:
            break
    pattern = Counter([longest])
    total = sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def _count_preceding_chunks(bucketed: DataFrame) -> DataFrame:
    """For each bucket, count the chunks of the same length in all preceding buckets.

    A common length can have millions of buckets, so the prefix sum runs in two levels: within groups of buckets
    (``shelf``), then across groups. At either level a task handles only about the square root of the bucket count.
    """
    grouped = bucketed.selectExpr("length", "lot", "lot DIV ceil(sqrt(lots)) AS shelf")
    bucket_sizes = aggregate(grouped, ["length", "shelf", "lot"], "count(*) AS pieces")
    group_offsets = aggregate(
        bucket_sizes, ["length", "shelf"], "sum(pieces) AS pieces"
    ).selectExpr(
        "length",
        "shelf",
        "sum(pieces) OVER (PARTITION BY length ORDER BY shelf) - pieces AS before_shelf",
    )
    return bucket_sizes.join(group_offsets, ["length", "shelf"]).selectExpr(
        "length",
        "lot",
        "before_shelf + sum(pieces) OVER (PARTITION BY length, shelf ORDER BY lot) - pieces AS earlier",
    )


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk numbers and the starting sequence and offset for each length in each bin pattern."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in pack_minimum_slack_bins(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + copies * repeats, copies, sequence_id, offset
            assigned[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
