"""Build a Merkle manifest for a dataset: a root hash covering every row, plus an inclusion proof per row.

Each source has its own Merkle tree, whose root is called a subroot. The subroots are the leaves of the top-level
tree. Given a trusted root, any row can be verified from its proof without the rest of the dataset.
All digests are lowercase hexadecimal SHA-256, and a parent hashes its children's digests as concatenated text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    replace,
    sha2,
    split,
)

from seatledger.llm.time_forward import (
    PROOF_STEP_TERMINATOR,
    DIGEST_PLACEHOLDER,
    TreeShape,
    build_merkle_proofs,
    build_merkle_forest,
)
from seatledger.operators.relational import aggregate, join_skewed
from seatledger.operators.running import with_running_totals
from seatledger.runtime import run_concurrently, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ADDED_COLUMNS = ("position", "subroot", "root", "proof")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if empty), the ``subroot`` per ``source``, and the rows with their proofs."""

    root: str | None
    sources: DataFrame
    entries: DataFrame


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null.

    The length prefix distinguishes null from an empty string and makes field boundaries unambiguous.
    """
    texts = (col(name).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_leaves(
    documents: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``leaf`` digest. Texts are hashed in full, without a shuffle."""
    return documents.select("doc_id", "source", leaf_digest(fields).alias("leaf"))


def build_manifest(leaves: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build a manifest from rows with ``doc_id``, ``source`` and a non-null ``leaf``.

    Leaves are sorted by ``doc_id`` within each source, and sources are sorted bytewise. Each entry is an input row
    plus its ``position`` in its source, ``subroot``, ``root`` and ``proof``. The proof holds the parent's hash
    input for every level up to the root, with ``*`` as a placeholder for the child digest.

    Null ids and the null source sort first. Ties on id are broken by leaf digest, and duplicate rows become
    adjacent leaves. Existing columns with the same names as the four added ones are replaced; others pass through.
    Empty input produces no root and no entries.
    """
    payload_expr = "struct(* EXCEPT (leaf)) AS cargo"
    rows = materialize(
        leaves.drop(*_ADDED_COLUMNS).selectExpr(
            "struct(source) AS tree", "leaf AS digest", payload_expr
        ),
        "leaves",
    )
    widths = materialize(aggregate(rows, ["tree"], "count(*) AS width"), "sources")
    n_sources, max_width = widths.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()

    def build_source_trees():
        indexed_leaves = with_running_totals(
            rows, ["tree"], ["cargo.doc_id", "digest"], {"position": "1"}
        )
        return build_merkle_forest(
            materialize(
                join_skewed(indexed_leaves, widths, "tree", "inner"), "placed_leaves"
            ),
            max_width,
            shape,
        )

    def index_sources():
        return with_running_totals(
            widths.selectExpr("tree", "0 AS everything"),
            ["everything"],
            ["tree"],
            {"position": "1"},
        )

    source_trees, source_positions = run_concurrently(
        leaves.sparkSession, lambda step: step(), [build_source_trees, index_sources]
    )
    subroots = source_trees.tops.join(source_positions, "tree").selectExpr(
        "everything AS tree",
        f"{n_sources}L AS width",
        "position",
        "digest",
        "tree AS cargo",
    )
    root_tree = build_merkle_forest(materialize(subroots, "subroots"), n_sources, shape)
    [root] = root_tree.tops.selectExpr("max(digest)").first()

    source_proofs = build_merkle_proofs(
        root_tree, root_tree.tops.selectExpr("tree", "digest AS top", "'' AS proof")
    )
    leaf_proofs = build_merkle_proofs(
        source_trees,
        source_proofs.selectExpr("cargo AS tree", "digest AS top", "proof"),
    )
    entries = leaf_proofs.select(
        "cargo.*",
        col("digest").alias("leaf"),
        "position",
        col("top").alias("subroot"),
        lit(root).cast("string").alias("root"),
        array_remove(split("proof", PROOF_STEP_TERMINATOR), "").alias("proof"),
    )
    return Manifest(
        root, source_trees.tops.selectExpr("tree.source", "digest AS subroot"), entries
    )


def siblings_digest(proof_column: str = "proof") -> Column:
    """Return a proof's fingerprint: the digest of all its sibling hashes, level by level and left to right."""
    return sha2(replace(array_join(proof_column, ""), lit(DIGEST_PLACEHOLDER)), 256)


def with_received_leaf(entries: DataFrame, received: DataFrame) -> DataFrame:
    """Add ``received_leaf`` to entries (``doc_id``, ``leaf``) by looking up each id in the received leaves.

    The value is null if the id was not received. If several leaves share an id (including a null id), the one
    matching the entry's ``leaf`` is used, falling back to the smallest.
    """
    received_leaves = materialize(
        received.selectExpr("struct(doc_id) AS id", "leaf").distinct(),
        "received_leaves",
    )
    rows = entries.drop("received_leaf").selectExpr(
        "struct(*) AS row", "struct(doc_id) AS id", "leaf"
    )
    rows = join_skewed(
        rows, aggregate(received_leaves, ["id"], "min(leaf) AS least"), "id"
    )
    rows = join_skewed(
        rows, received_leaves.selectExpr("*", "leaf AS own"), ["id", "leaf"]
    )
    return rows.selectExpr("row.*", "coalesce(own, least) AS received_leaf")


def verify_proofs(entries: DataFrame) -> DataFrame:
    """Add ``folded_root``, recomputed from ``received_leaf`` and the proof, and ``verified``, true if it equals ``root``.

    A row that was not received has a null ``folded_root`` and is not ``verified``. No shuffle is required.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(replace(step, lit(DIGEST_PLACEHOLDER), digest), 256)

    recomputed = entries.withColumn(
        "folded_root", F.aggregate("proof", "received_leaf", hash_parent)
    )
    return recomputed.withColumn("verified", expr("folded_root <=> root"))


def find_unlisted_leaves(entries: DataFrame, received: DataFrame) -> DataFrame:
    """Return the received leaves that are not in the manifest, which indicate added or modified rows."""
    return join_skewed(received, entries.select("leaf").distinct(), "leaf", "left_anti")
