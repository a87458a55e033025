"""Cluster and deduplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from seatledger.llm.arrays import lengths_to_offsets, mix64, concat_ranges, row_sums
from seatledger.llm.components import connected_components
from seatledger.llm.darts import compute_dart_minhash, compute_weighted_shingles
from seatledger.llm.linking import link_similar_members
from seatledger.llm.overlap_bound import may_reach, group_by_rare_shingles
from seatledger.llm.tasks import with_text_columns
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.runtime import materialize

# Sketch tolerance in standard errors. A pair at the threshold has a false negative rate of three in a million.
_STANDARD_ERRORS = 4.5
_SKETCHES_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair with similarity 0.8 shares a band with probability 0.9998, rising to 0.999999 at
    similarity 0.85. ``block_bytes`` and ``broadcast_rows`` bound memory use and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    block_bytes: int = 1 << 20
    broadcast_rows: int = 200_000

    def sign(self, texts: pa.StringArray) -> dict:
        """Compute each text's LSH band keys and its sketch, which holds one byte per MinHash signature value."""
        text_shingles = compute_weighted_shingles(texts, self.shingle_words)
        signatures = np.stack(
            [
                compute_dart_minhash(shingles, self.bands * self.band_rows)
                for shingles in text_shingles
            ]
        )
        band_keys = (
            mix64(signatures).reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        )
        return {
            "buckets": pa.ListArray.from_arrays(
                self.bands * np.arange(len(texts) + 1), band_keys
            ),
            "sketch": [sketch.tobytes() for sketch in signatures.astype(np.uint8)],
        }

    def may_be_similar(
        self, sketches: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether sketches match in enough positions to justify an exact comparison."""
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        expected_matches = self.threshold * matrix.shape[1]
        min_matches = expected_matches - _STANDARD_ERRORS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda member, others: (matrix[others] == matrix[member]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def are_similar(
        self, texts: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks the exact weighted Jaccard similarity of full texts against the threshold."""
        hashes, weights = zip(
            *compute_weighted_shingles(pa.array(texts, pa.string()), self.shingle_words)
        )
        lengths = np.fromiter(map(len, hashes), np.int64)
        offsets, weights = lengths_to_offsets(lengths), np.concatenate(weights)
        _, ids, doc_freqs = np.unique(
            np.concatenate(hashes), return_inverse=True, return_counts=True
        )
        totals = row_sums(weights, offsets)
        member_weights = np.zeros(len(doc_freqs))
        # Shingles unique to one text cannot overlap. This upper bound prunes most pairs without comparing them.
        max_overlap = row_sums(weights * (doc_freqs[ids] > 1), offsets)

        def meets_threshold(
            overlap: np.ndarray, member: int, others: np.ndarray
        ) -> np.ndarray:
            return (
                overlap / (totals[member] + totals[others] - overlap)
                >= self.threshold - 1e-12
            )

        def is_similar(member: int, others: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(max_overlap[member], max_overlap[others]), member, others
            )
            if len(others := others[is_match]):
                member_slice = slice(offsets[member], offsets[member + 1])
                other_indices = concat_ranges(offsets[others], lengths[others])
                member_weights[ids[member_slice]] = weights[member_slice]
                overlap = row_sums(
                    np.minimum(
                        member_weights[ids[other_indices]], weights[other_indices]
                    ),
                    lengths_to_offsets(lengths[others]),
                )
                member_weights[ids[member_slice]] = 0
                is_match[is_match] = meets_threshold(overlap, member, others)
            return is_match

        return is_similar


def assign_near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest id in each row's near-duplicate class, and ``class_size``, the class's row count.

    Two texts are linked if the weighted Jaccard similarity of their word shingles meets the threshold, and each
    connected component is a class. Exact duplicates are merged first. The remaining texts are joined on the bands
    of their DartMinHash signatures. Sketches then narrow the buckets to candidate clusters, and only those texts
    are fetched and compared exactly. Buckets are never truncated or collected into a single task. Sketches are
    compared in blocks of a few hundred. If that leaves more than one block of a bucket unconnected, as when pages
    share a template, the bucket is split losslessly on its texts' rarest shingles instead of comparing block pairs.

    Tokenization ignores ASCII case and punctuation. A text shorter than a shingle matches texts with the same
    words, a text with no words matches only identical text, and null is treated as empty. Rows with duplicate or
    null ids are classified by text as usual; ``class_id`` is null if no member has an id. Existing ``class_id``
    and ``class_size`` columns are replaced. Empty input produces empty output.
    """
    rows = _with_text_digest(
        documents.drop("class_id", "class_size"), id_column, text_column
    )
    return rows.join(
        _build_duplicate_classes(rows, config), "digest", "left"
    ).selectExpr(
        "row.*",
        "coalesce(class_id, id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each class of ``assign_near_duplicate_classes``.

    Null ids sort last, and ties on id are broken by the smallest text digest. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    rows = _with_text_digest(documents, id_column, text_column)
    classified = rows.join(_build_duplicate_classes(rows, config), "digest", "left")
    # Filtering with explode drops the other rows and stops the filters below from splitting the join into two shuffles.
    keep_condition = "is_kept IS NULL OR is_kept AND id <=> class_id"
    retained = classified.selectExpr(
        "row",
        "digest",
        f"explode(if({keep_condition}, array(coalesce(copies, 1)), array())) AS copies",
    )
    return (
        retained.filter("copies = 1")
        .unionByName(retained.filter("copies > 1").dropDuplicates(["digest"]))
        .select("row.*")
    )


def _with_text_digest(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = coalesce(col(text_column).cast("string"), lit(""))
    digest = unhex(substring(sha2(text, 256), 1, 32))
    return documents.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _build_duplicate_classes(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text whose class contains more than one row."""
    with_signatures = with_text_columns(
        rows, "text", "buckets array<long>, sketch binary", config.sign
    )
    signature_aggs = ("first(buckets) AS buckets", "first(sketch) AS sketch")
    distinct_texts = aggregate(
        with_signatures,
        ["digest"],
        "min(id) AS id",
        "count(*) AS copies",
        *signature_aggs,
    )
    signatures = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "signatures"
    )

    lsh_candidates = _find_lsh_candidates(signatures)
    filter_kwargs = {
        "threshold": config.threshold,
        "shingle_words": config.shingle_words,
    }
    prefilter = partial(may_reach, **filter_kwargs)

    def fetch_texts(grouped: DataFrame) -> DataFrame:
        lookup = grouped.join(lsh_candidates, "node").selectExpr(
            "digest", "id AS wanted_id", "group", "node", "centrality"
        )
        fetched = rows.join(_materialize_lookup(lookup, config), "digest").filter(
            "id <=> wanted_id"
        )
        members = fetched.selectExpr(
            "group", "node", "centrality", "CAST(text AS BINARY) AS payload"
        )
        return materialize(members.dropDuplicates(["node"]), "candidates")

    def link_by_rare_shingles(large_group_members: DataFrame) -> DataFrame:
        candidates = prefilter(
            fetch_texts(
                large_group_members.selectExpr("node", "0L AS group").distinct()
            )
        )
        regrouped = group_by_rare_shingles(candidates, **filter_kwargs).join(
            sketches.drop("groups"), "node"
        )
        return link_similar_members(
            materialize(regrouped, "regrouped"),
            config.may_be_similar,
            config.block_bytes,
        )

    sketches = lsh_candidates.selectExpr(
        "groups", "node", "centrality", "sketch AS payload"
    )
    bucket_members = sketches.selectExpr(
        "explode(groups) AS group", "* EXCEPT (groups)"
    )
    block_bytes = min(
        config.block_bytes, _SKETCHES_PER_BLOCK * config.bands * config.band_rows
    )
    candidate_links = link_similar_members(
        bucket_members, config.may_be_similar, block_bytes, detour=link_by_rare_shingles
    )
    candidate_texts = fetch_texts(
        connected_components(candidate_links).withColumnRenamed("root", "group")
    )
    links = link_similar_members(
        candidate_texts, config.are_similar, config.block_bytes, prefilter
    )

    members = signatures.join(connected_components(links), "node", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    members = members.selectExpr(
        "digest", "id", "copies", "coalesce(root, node) AS root"
    )
    classes = aggregate(
        members,
        ["root"],
        "min(id) AS class_id",
        "sum(copies) AS class_size",
        "min(struct(id IS NULL, id, digest)).digest AS kept",
    )
    classified = join_skewed(members, classes, "root", "inner").selectExpr(
        "*", "digest = kept AS is_kept"
    )
    return _materialize_lookup(
        classified.select("digest", "copies", "class_id", "class_size", "is_kept"),
        config,
    )


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return the texts that share an LSH bucket, with their ``groups`` and ``centrality`` (summed shared bucket sizes).

    The group id is a hash of its members, so buckets containing the same texts collapse into one group.
    """
    bands = signatures.selectExpr("node", "explode(buckets) AS bucket")
    buckets = aggregate(
        bands, ["bucket"], "count(*) AS members", "bit_xor(xxhash64(node)) AS group"
    )
    collisions = join_skewed(bands, buckets.filter("members > 1"), "bucket", "inner")
    grouped = aggregate(
        collisions,
        ["node"],
        "collect_set(group) AS groups",
        "sum(members) AS centrality",
    )
    return materialize(
        grouped.join(signatures.select("node", "digest", "id", "sketch"), "node"),
        "bucketed",
    )


def _materialize_lookup(lookup: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize a lookup to join to the full corpus, broadcasting it if small enough to avoid shuffling text."""
    materialized = materialize(lookup, "by-digest")
    return (
        broadcast(materialized)
        if materialized.count() <= config.broadcast_rows
        else materialized
    )
